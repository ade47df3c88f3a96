"""Estimate how well a table's layout supports data skipping, using only Parquet footer statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from citeloom.operators.ordering import running_total


def estimate_lookup_costs(
    row_groups_df: DataFrame, lookup_keys_df: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Return table sizes and the number of row groups and rows that lookups read, grouped by ``group_columns``.

    ``row_groups_df`` comes from ``task_files.row_groups``, and ``lookup_keys_df`` has distinct values of ``key``.
    A sweep line avoids testing every key against every row group: keys and bounds are sorted together,
    and a running total counts the keys between each row group's lower and upper bound. A row group
    without statistics is read by every lookup.
    """
    row_group_columns = [
        *group_columns,
        "file",
        "row_group",
        "row_count",
        "stored_bytes",
    ]
    # Bounds are inclusive: on equal keys, a lower bound sorts before the lookup and an upper bound after it.
    bounds_df = row_groups_df.selectExpr(
        *row_group_columns, "stack(2, low, -1, high, 1) AS (key, side)"
    )
    events_df = bounds_df.unionByName(
        lookup_keys_df.withColumn("side", lit(0)), allowMissingColumns=True
    )
    sort_keys = [*group_columns, expr("if(key IS NULL, side, 0)"), "key", "side"]
    cumulative_df = running_total(
        events_df.withColumn("is_lookup", expr("int(side = 0)")), sort_keys, "is_lookup"
    )
    row_group_reads_df = (
        cumulative_df.filter("side != 0")
        .groupBy(*row_group_columns)
        .agg(expr("sum(side * running_total) AS reads"))
    )
    return row_group_reads_df.groupBy(*group_columns).agg(
        count_distinct("file").alias("files"),
        count("*").alias("row_groups"),
        F.sum("row_count").alias("row_count"),
        F.sum("stored_bytes").alias("stored_bytes"),
        F.sum("reads").alias("row_groups_read"),
        expr("sum(reads * row_count) AS rows_read"),
    )
