"""Deduplication to one row per key.

These operators use aggregates rather than windows: partial aggregation reduces each task's rows to one
per key, so a key with a billion duplicates reaches its final task as one row per upstream task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

FIRST = "first"
LATEST = "latest"


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first or latest row per key, with ``extra_aggs`` computed over all rows of that key.

    ``order_by`` must not produce ties.
    """
    agg_func = {FIRST: min_by, LATEST: max_by}[keep]
    payload = struct(*(column for column in df.columns if column not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order_by)).alias("_row"), *extra_aggs
    )
    return deduplicated_df.select(
        *keys, "_row.*", *deduplicated_df.columns[len(keys) + 1 :]
    )


def max_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the maximum row per key, comparing ``order_by`` lexicographically with nulls lowest.

    Sort columns after the last requested column cannot affect the result, so they are not read.
    """
    sort_cols = order_by[: max(order_by.index(column) for column in columns) + 1]
    max_df = df.groupBy(key).agg(F.max(struct(*sort_cols)).alias("_row"))
    return max_df.select(key, *(f"_row.{column}" for column in columns))
