"""Global ordering via range partitioning and per-file offsets, avoiding a single-partition window."""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, max_by, min_by, struct

from citeloom.operators.sizing import (
    estimate_core_count,
    coalesce_small_input,
    estimate_input_bytes,
)
from citeloom.sources.literals import create_local_df
from citeloom.sources.scratch import save

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARGET_FILE_BYTES = 256 << 20

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in partition order.
MAX_FILES = 99_999


def range_sort(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort so the written output follows ``order_by`` by file name, then row index."""
    num_files = min(
        max(
            math.ceil(estimate_input_bytes(df) / TARGET_FILE_BYTES),
            estimate_core_count(df),
        ),
        MAX_FILES,
    )
    return df.repartitionByRange(num_files, *order_by).sortWithinPartitions(*order_by)


def with_stored_position(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` column to a Parquet scan, ordered by file name, then row index."""
    return _with_file_offset(scan_df, lit(1)).select(
        *scan_df.columns, expr("_offset + _row + 1 AS position")
    )


def stored_key_ranges(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first_position, last_position and row_count of each key in a stored table."""
    return (
        with_stored_position(scan_df)
        .groupBy(*keys)
        .agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            count("*").alias("row_count"),
        )
    )


def with_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, the 1-based global row number when sorted by ``order_by``."""
    return with_stored_position(save(df.orderBy(*order_by)))


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of the integer column ``value_col`` ordered by ``order_by``."""
    # Each window partition covers just one file of the range-partitioned output.
    file_running_total = F.sum(value_col).over(
        Window.partitionBy("_file").orderBy("_row")
    )
    with_offsets_df = _with_file_offset(save(df.orderBy(*order_by)), col(value_col))
    return with_offsets_df.select(
        *df.columns, (col("_offset") + file_running_total).alias("running_total")
    )


def _with_file_offset(scan_df: DataFrame, value_col: Column) -> DataFrame:
    """Add each row's file path, its row index, and the sum of ``value_col`` over all preceding files."""
    indexed_df = scan_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    # Safe to collect: one row per file is no more than Spark's own file index holds.
    file_totals = sorted(indexed_df.groupBy("_file").agg(F.sum(value_col)).collect())
    offsets = accumulate((total for _, total in file_totals), initial=0)
    offsets_df = create_local_df(
        scan_df.sparkSession,
        zip((path for path, _ in file_totals), offsets),
        "_file string, _offset bigint",
    )
    return indexed_df.join(offsets_df, "_file")


def order_summary(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize a stored table's ordering by ``keys`` in one row: row_count, first_key, last_key, out_of_order."""
    return order_summaries({"": (scan_df, keys)}).drop("table_name")


def order_summaries(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Return an :func:`order_summary` per ``table_name``, given each table's scan and sort keys.

    Tables with the same key types are processed in one job.
    """
    tables_by_key_type = defaultdict(dict)
    for name, (scan_df, keys) in tables.items():
        key = struct(
            *(col(column).alias(f"key_{i}") for i, column in enumerate(keys))
        ).alias("key")
        keys_df = scan_df.select(
            key,
            lit(name).alias("table_name"),
            "_metadata.file_path",
            "_metadata.row_index",
        )
        tables_by_key_type[keys_df.dtypes[0]][name] = keys_df
    return reduce(
        DataFrame.union, map(_summarize_table_group, tables_by_key_type.values())
    )


def _summarize_table_group(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the ordering of tables that share a key type, comparing adjacent rows during the scan.

    Only the boundary keys of each run of rows are shuffled. They are compared within each file, then across files.
    """
    keys_df = reduce(DataFrame.union, tables.values())
    key_type = keys_df.schema["key"].dataType

    def nulls_last_key(boundary: str) -> Column:
        return expr(
            f"struct({', '.join(f'{boundary}.{key} IS NULL, {boundary}.{key}' for key in key_type.names)})"
        )

    def merge_summaries(df: DataFrame, order_by: str, *group_cols: str) -> DataFrame:
        previous_last_key = lag(nulls_last_key("last")).over(
            Window.partitionBy(*group_cols).orderBy(order_by)
        )
        return (
            df.withColumn(
                "falls_at_border", nulls_last_key("first") < previous_last_key
            )
            .groupBy(*group_cols)
            .agg(
                min_by("first", order_by).alias("first"),
                max_by("last", order_by).alias("last"),
                F.sum("size").alias("size"),
                expr("sum(falls) + count_if(falls_at_border) AS falls"),
            )
        )

    boundary_fields = f"first {key_type.simpleString()}, last {key_type.simpleString()}"
    schema = f"table_name string, file string, start long, {boundary_fields}, size long, falls long"
    runs_df = coalesce_small_input(keys_df).mapInArrow(
        lambda batches: map(_summarize_runs, batches), schema
    )
    summaries_df = merge_summaries(
        merge_summaries(runs_df, "start", "table_name", "file"), "file", "table_name"
    )
    table_names_df = create_local_df(
        keys_df.sparkSession, zip(tables), "table_name string"
    )
    return table_names_df.join(summaries_df, "table_name", "left").selectExpr(
        "table_name",
        "coalesce(size, 0) AS row_count",
        "first.key_0 AS first_key",
        "last.key_0 AS last_key",
        "coalesce(falls, 0) AS out_of_order",
    )


def _summarize_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the boundary keys, size and ``falls`` of each run of consecutive rows from the same file.

    ``falls`` counts the rows whose key sorts before the previous row's key, with nulls last.
    """
    file_paths = batch["file_path"]
    row_indices = batch["row_index"].to_numpy()
    keys = batch["key"]
    is_consecutive = (np.diff(row_indices) == 1) & np.asarray(
        pc.equal(file_paths[1:], file_paths[:-1])
    )
    is_out_of_order = pa.repeat(False, len(is_consecutive))
    for column in reversed(keys.flatten()):
        previous, current = column[:-1], column[1:]
        is_less = pc.coalesce(pc.less(current, previous), current.is_valid())
        is_greater = pc.coalesce(pc.greater(current, previous), previous.is_valid())
        is_out_of_order = pc.or_(is_less, pc.and_not(is_out_of_order, is_greater))
    starts = np.flatnonzero(np.append(True, ~is_consecutive))
    sizes = np.diff(starts, append=len(row_indices))
    out_of_order_counts = np.add.reduceat(
        np.append(0, is_consecutive & np.asarray(is_out_of_order)), starts
    )
    locations = {
        "table_name": batch["table_name"].take(starts),
        "file": file_paths.take(starts),
        "start": row_indices[starts],
    }
    boundary_keys = {"first": keys.take(starts), "last": keys.take(starts + sizes - 1)}
    return pa.record_batch(
        locations | boundary_keys | {"size": sizes, "falls": out_of_order_counts}
    )
