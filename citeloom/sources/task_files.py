"""File operations that Spark has no operator for. They run in tasks using Arrow, which needs access to the storage."""

from __future__ import annotations

import codecs
import gzip
import re
import shutil
import sys
import uuid
from collections.abc import Sequence
from itertools import count
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from citeloom.sources.literals import create_local_df

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_GROUP_SCHEMA = "file string, row_group int, row_count bigint, stored_bytes bigint, low string, high string"


def concatenate_files(
    spark: SparkSession, paths: Sequence[str], output_dir: str
) -> str:
    """Concatenate the files' raw bytes, in order, into a new file in ``output_dir`` and return its path."""

    def concatenate(_):
        # Use a unique name per task attempt so that a retry cannot collide with a lost attempt.
        output_path = f"{output_dir}/{uuid.uuid4().hex}"
        fs, target = _resolve_filesystem(output_path)
        with fs.open_output_stream(target, compression=None) as sink:
            for path in paths:
                with fs.open_input_stream(
                    _resolve_filesystem(path)[1], compression=None
                ) as source:
                    shutil.copyfileobj(source, sink, 1 << 20)
        yield pd.DataFrame({"path": [output_path]})

    return (
        spark.range(1, numPartitions=1)
        .mapInPandas(concatenate, "path string")
        .collect()[0]
        .path
    )


def read_gzip_lines(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Read gzip files under ``root`` as (path, line_no, line) rows, with the same lines as Spark's text reader."""

    def read_partition(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_lines(root, path)

    files_df = create_local_df(spark, zip(paths), "path string").repartition(len(paths))
    return files_df.mapInArrow(
        read_partition, "path string, line_no bigint, line string"
    )


def _read_lines(root: str, path: str):
    fs, file_path = _resolve_filesystem(f"{root}/{path}")
    line_numbers = count(1)
    with fs.open_input_stream(file_path, compression=None) as compressed, gzip.open(
        compressed
    ) as reader:
        if reader.peek(len(codecs.BOM_UTF8)).startswith(codecs.BOM_UTF8):
            reader.read(len(codecs.BOM_UTF8))
        while lines := reader.readlines(8 << 20):
            stripped = pa.array([line.removesuffix(b"\n") for line in lines]).view(
                pa.string()
            )
            yield pa.record_batch(
                {
                    "path": [path] * len(stripped),
                    "line_no": [next(line_numbers) for _ in lines],
                    "line": stripped,
                }
            )


def row_groups(spark: SparkSession, uris: Sequence[str], column: str) -> DataFrame:
    """Return one row per non-empty Parquet row group, with its size and the min/max of ``column`` if available."""

    def read_footers(batches):
        for batch in batches:
            if groups := [
                group
                for uri in batch["file"]
                for group in _read_footer(unquote(uri), column)
            ]:
                yield pd.DataFrame(groups)

    return create_local_df(spark, zip(uris), "file string").mapInPandas(
        read_footers, ROW_GROUP_SCHEMA
    )


def _read_footer(file: str, column: str):
    fs, path = _resolve_filesystem(file)
    footer = pq.read_metadata(path, filesystem=fs)
    for index in range(footer.num_row_groups):
        group = footer.row_group(index)
        chunks = {
            chunk.path_in_schema: chunk
            for chunk in map(group.column, range(group.num_columns))
        }
        statistics = chunks[column].statistics
        bounds = (
            (statistics.min, statistics.max)
            if statistics and statistics.has_min_max
            else (None, None)
        )
        if group.num_rows:
            yield file, index, group.num_rows, sum(
                chunk.total_compressed_size for chunk in chunks.values()
            ), *bounds


def _resolve_filesystem(hadoop_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", hadoop_path), safe=":/@")
    )
