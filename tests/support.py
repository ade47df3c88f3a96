"""Helpers for building data folders and comparing results."""

from __future__ import annotations

import gzip
import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from citeloom.model import TABLES
from citeloom.sources.corpus import SIDE_TABLE_SCHEMAS
from citeloom.sources.warehouse import Draft

PREFIX = "https://scholar.example/"

LOADED_TABLES = (
    "works",
    "authors",
    "works_authorships",
    "works_referenced_works",
    "works_topics",
    "works_primary_locations",
    "works_open_access",
)
SCHEMAS = {
    name: TABLES[name].schema for name in (*LOADED_TABLES, "works_funders")
} | SIDE_TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_folder(
    folder: Path, archived: bool = True, **tables: Iterable[Mapping | Sequence]
) -> str:
    """Write each table's rows (mappings or tuples) to Parquet in ``folder``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {*(SCHEMAS if archived else LOADED_TABLES), *tables}:
        columns = [
            column.split()
            for column in (SCHEMAS.get(name) or TABLES[name].schema).split(", ")
        ]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
        )
        rows = [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def snapshot_path(entity: str, day: int = 1, part: int = 0) -> str:
    return f"data/{entity}/updated_date=2025-01-{day:02d}/{part:04d}.gz"


def to_archive_rows(
    files: Mapping[str, Iterable[Mapping | str]],
) -> list[tuple[str, int, str]]:
    """Convert each file's records (mappings or raw text) to (path, line number, line) archive rows."""
    return [
        (path, line_number, line if isinstance(line, str) else json.dumps(line))
        for path, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def write_snapshot(root: Path, files: Mapping[str, Iterable[Mapping | str]]) -> str:
    """Write a snapshot mirror of gzip files, all with the same modification time."""
    (root / "data").mkdir(parents=True, exist_ok=True)
    for path, lines in files.items():
        target = root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(
            gzip.compress(
                "".join(
                    f"{line}\n" for _, _, line in to_archive_rows({path: lines})
                ).encode(),
                0,
            )
        )
        os.utime(target, (1_700_000_000, 1_700_000_000))
    return str(root)


def fail_after_write(table: str):
    """Return a context manager that patches ``Draft.write`` to raise InterruptedError after writing ``table``."""
    original_write = Draft.write

    def write_then_fail(draft: Draft, name: str, *args, **kwargs) -> None:
        original_write(draft, name, *args, **kwargs)
        if name == table:
            raise InterruptedError(table)

    return mock.patch.object(Draft, "write", write_then_fail)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sum_plan_metric(df: DataFrame, metric: str, node_prefix: str = "") -> int:
    """Sum a metric over plan nodes whose names start with ``node_prefix``. Collect the DataFrame first."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        is_match = node.nodeName().startswith(node_prefix) and node.metrics().contains(
            metric
        )
        children_total = sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )
        return children_total + (
            node.metrics().apply(metric).value() if is_match else 0
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def measure_disk_bytes(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Return the total shuffle write, disk spill and output bytes from building and executing a DataFrame."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        build_df().write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in attempts
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, ignoring row order and rounding error in doubles."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert (
            actual_item.type.id == expected_item.type.id
        ), f"{actual_item} is not {expected_item}"

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        sort_key_mask = [
            not pa.types.is_float64(column.type) for column in table.schema
        ]
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value, is_key in zip(row, sort_key_mask) if is_key]
            ),
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9)
        return left == right

    for actual_item, expected_item in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(values_match, actual_item, expected_item)
        ), f"got {actual_item}, expected {expected_item}"
    assert actual.num_rows == expected.num_rows
