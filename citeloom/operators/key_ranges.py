"""Range predicates for data skipping when looking up a set of keys in a sorted table.

Parquet reduces a long ``IN`` list to its minimum and maximum, so one key at each end of a table forces it to
read everything in between. Separate ranges are evaluated individually against row groups and their pages.
Any number of keys is therefore covered by a bounded number of ranges that exclude the widest gaps between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, substring

Range = tuple[str, str]

# Maximum number of ranges per filter, and of the key groups that they are built from.
MAX_RANGES = 512
MAX_KEY_GROUPS = 16 * MAX_RANGES

# Length of the key prefix used to measure gaps between keys.
TELLING_LENGTH = 64


def key_ranges_by_prefix(keys: DataFrame) -> list[Range]:
    """Return the (min, max) key per prefix, using the longest prefix that fits about :data:`MAX_KEY_GROUPS` groups."""
    keys = keys.toDF("key")
    prefixes = keys.selectExpr(
        "key", f"explode(sequence(0, least(length(key), {TELLING_LENGTH}))) AS size"
    )
    counts = prefixes.groupBy("size").agg(
        expr("approx_count_distinct(left(key, size))"),
        expr("count_if(length(key) = size)"),
    )
    prefix_length = shorter_key_count = 0
    for length, prefix_count, full_key_count in sorted(counts.collect()):
        if shorter_key_count + prefix_count > MAX_KEY_GROUPS:
            break
        prefix_length = length
        shorter_key_count = shorter_key_count + full_key_count
    groups = keys.groupBy(substring("key", 1, prefix_length)).agg(
        F.min("key"), F.max("key")
    )
    return [(low, high) for _, low, high in groups.collect()]


def coalesce_ranges(ranges: Sequence[Range]) -> list[Range]:
    """Merge disjoint ranges across their narrowest gaps until at most :data:`MAX_RANGES` remain."""
    ranges = sorted(ranges)
    gaps = {
        i: _key_to_int(ranges[i][0]) - _key_to_int(ranges[i - 1][1])
        for i in range(1, len(ranges))
    }
    splits = sorted(nlargest(MAX_RANGES - 1, gaps, gaps.get))
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(ranges)])
        if end
    ]


def within(column: str, ranges: Sequence[Range]) -> Column:
    """Test whether a string column is in any of the sorted ranges, as a binary search that supports Parquet pushdown."""

    def build_gap_predicate(first: int, last: int) -> str:
        if first == last:
            return "true"
        middle = (first + last) // 2
        below = f"{column} <= {_string_literal(ranges[middle][1])} AND {build_gap_predicate(first, middle)}"
        above = f"{column} >= {_string_literal(ranges[middle + 1][0])} AND {build_gap_predicate(middle + 1, last)}"
        return f"({below} OR {above})"

    if not ranges:
        return lit(False)
    bounds = f"{column} >= {_string_literal(ranges[0][0])} AND {column} <= {_string_literal(ranges[-1][1])}"
    # The lambda excludes the filter from whole-stage codegen, which would compile it into one oversized method.
    codegen_barrier = f"exists(array({column}), key -> key IS NOT NULL)"
    return expr(
        f"{bounds} AND {build_gap_predicate(0, len(ranges) - 1)} AND {codegen_barrier}"
    )


def _key_to_int(key: str) -> int:
    return int.from_bytes(key.encode()[:TELLING_LENGTH].ljust(TELLING_LENGTH, b"\0"))


def _string_literal(key: str) -> str:
    return f"string(X'{key.encode().hex()}')"
