"""Skew-aware joins for tables in which a single key may account for a large fraction of the rows."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from citeloom.operators.key_ranges import (
    Range,
    coalesce_ranges,
    key_ranges_by_prefix,
    within,
)
from citeloom.operators.sizing import (
    can_broadcast,
    estimate_input_bytes,
    is_small_input,
    estimate_task_count,
)
from citeloom.sources.literals import create_local_df
from citeloom.sources.scratch import save, save_with_count

# Target size in bytes of the sample used to detect hot keys.
SAMPLE_BYTES = 16 << 20

# Approximate number of right-side rows per key sent to one task in a many-to-many join.
SLICE_ROWS = 1_000

# Maximum number of values pushed down to the Parquet reader as an IN list, so that it can use bloom filters.
MAX_PUSHED_VALUES = 2_000


class SkewJoin:
    """Equi-joins on ``keys`` that salt the hot keys detected in ``profile_df``.

    ``profile_df`` is sampled at most once. It can be the materialized table that the join input derives from:
    a key that is not hot there stays below one task's share of that table, regardless of later filters.
    Spark's adaptive skew handling does not cover these joins because it skips sides that end in an
    aggregate. Sampling affects only partitioning, never the result.
    """

    def __init__(self, profile_df: DataFrame, *keys: str):
        self._profile = profile_df
        self._keys = list(keys)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        on: str | None = None,
        bulky: bool = False,
    ) -> DataFrame:
        """Join ``df`` to ``lookup``, which has few rows per key.

        ``on`` overrides the name of the join key. Set ``bulky`` if the lookup is much larger than its source
        data. Size estimates are unreliable in that case, so a sort-merge join is used because it can spill.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched rows of a split key"
            )
        keys = [on] if on else self._keys
        if not bulky and can_broadcast(lookup):
            return df.join(broadcast(lookup), keys, how)
        if self._hot_keys is None:
            return df.join(lookup.hint("merge") if bulky else lookup, keys, how)

        # The partition id spreads identical rows across salts and, unlike a random number, is stable on retry.
        salt = pmod(xxhash64(spark_partition_id(), *df.columns), col("_pieces")).cast(
            "int"
        )
        salted = self._with_pieces(df, keys).withColumn("_piece", salt).drop("_pieces")
        replicated = self._with_pieces(lookup, keys).withColumn(
            "_piece", expr("explode(sequence(0, _pieces - 1))")
        )
        replicated = replicated.drop("_pieces")
        return salted.join(
            replicated.hint("merge") if bulky else replicated, [*keys, "_piece"], how
        ).drop("_piece")

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """Hot key hashes with their salt bucket counts (fewer than four rows per task), or None if there are none."""
        if is_small_input(self._profile):
            return None
        spark = self._profile.sparkSession
        slots = 4 * estimate_task_count(self._profile)
        fraction = min(
            1.0, max(SAMPLE_BYTES / max(estimate_input_bytes(self._profile), 1), 1e-4)
        )
        sample = self._profile.select(xxhash64(*self._keys).alias("_hash")).sample(
            fraction, seed=0
        )
        # The rollup's grand total sorts first, and fewer than `slots` keys can exceed 1 / `slots` of it.
        top_counts = (
            sample.rollup("_hash")
            .count()
            .orderBy(desc("count"), asc_nulls_first("_hash"))
            .take(slots)
        )
        bucket_counts = [
            (key, math.ceil(slots * count / top_counts[0]["count"]))
            for key, count in top_counts[1:]
        ]
        hot_keys = [(key, count) for key, count in bucket_counts if count > 1]
        return (
            create_local_df(spark, hot_keys, "_hash bigint, _pieces int")
            if hot_keys
            else None
        )

    def _with_pieces(self, df: DataFrame, keys: list[str]) -> DataFrame:
        joined = df.withColumn("_hash", xxhash64(*keys)).join(
            broadcast(self._hot_keys), "_hash", "left"
        )
        return joined.withColumn("_pieces", coalesce("_pieces", lit(1))).drop("_hash")


def skew_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Run a single :class:`SkewJoin`, sampling hot keys from ``df`` itself, which should be cheap to scan."""
    return SkewJoin(df, *keys).join(df, lookup, how)


def join_many_to_many(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join two tables that may have hot keys on either or both sides. Both should be cheap to scan.

    Each key's right rows are hashed into slices of bounded size and its left rows are replicated per slice,
    which never creates more rows than the join returns. This reduces the problem to an ordinary skew join.
    """
    if is_small_input(left) and is_small_input(right):
        return left.join(right, list(keys))
    slice_counts = right.groupBy(*keys).agg(
        expr(f"int(ceil(count(*) / {SLICE_ROWS})) AS _slices")
    )
    hot_keys, hot_key_count = save_with_count(slice_counts.filter("_slices > 1"))
    if not hot_key_count:
        return skew_join(left, right, *keys)

    def with_slice_count(df: DataFrame) -> DataFrame:
        return skew_join(df, hot_keys, *keys, how="left").fillna(1, ["_slices"])

    sliced = with_slice_count(right).withColumn(
        "_slice", pmod(F.hash(*right.columns), col("_slices"))
    )
    replicated = with_slice_count(left).withColumn(
        "_slice", expr("explode(sequence(0, _slices - 1))")
    )
    return skew_join(
        save(replicated.drop("_slices")), sliced.drop("_slices"), *keys, "_slice"
    ).drop("_slice")


class KeySet:
    """Keys from a single-column DataFrame, computed once and used to filter materialized tables.

    For any number of keys, covering ranges are pushed down so that the scan of a sorted table can skip the
    row groups and pages between them. Exact matching uses an IN list for small sets and a semi join otherwise.
    """

    def __init__(self, keys_df: DataFrame):
        self._wanted = keys_df

    def rows_of(self, table: DataFrame, column: str) -> DataFrame:
        if is_small_input(table):
            return table.join(self._wanted.toDF(column), column, "left_semi")
        is_string = self._wanted.dtypes[0][1] == "string"
        in_ranges = within(column, self._ranges) if is_string else lit(True)
        if isinstance(self._values, list):
            return table.filter(col(column).isin(self._values) & in_ranges)
        return SkewJoin(table, column).join(
            table.filter(in_ranges), self._values.toDF(column), "left_semi"
        )

    @cached_property
    def _values(self) -> list | DataFrame:
        values, count = save_with_count(self._wanted.dropna().distinct())
        return (
            [row[0] for row in values.collect()]
            if count <= MAX_PUSHED_VALUES
            else values
        )

    @cached_property
    def _ranges(self) -> list[Range]:
        values = self._values
        return coalesce_ranges(
            list(zip(values, values))
            if isinstance(values, list)
            else key_ranges_by_prefix(values)
        )


def rows_matching(
    table: DataFrame, column: str, values: DataFrame | KeySet
) -> DataFrame:
    """Filter a materialized table to the rows whose ``column`` is in ``values``."""
    key_set = values if isinstance(values, KeySet) else KeySet(values)
    return key_set.rows_of(table, column).select(*table.columns)
