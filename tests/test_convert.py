"""Tests for converting gzip mirrors, using synthetic records and a deliberately truncated line."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from citeloom.model import CORE_TABLES
from citeloom.plans.convert import convert, entity_metadata_key
from citeloom.plans.ledger import QUARANTINE, read_ledger
from citeloom.sources.mirror import Mirror
from citeloom.sources.records import BadLineError
from citeloom.sources.warehouse import Warehouse
from tests.support import rows_of, snapshot_path, write_snapshot

FILES = {
    snapshot_path("concepts", 1): [
        {"id": "C1", "display_name": "January", "ancestors": [{"id": "C0"}]}
    ],
    snapshot_path("concepts", 2): [
        {"id": "C1", "display_name": "February", "ancestors": [{"id": "C9"}]},
        {"id": "C2"},
    ],
    snapshot_path("works", 1): [{"id": "W1", "title": "old"}, "", '{"id": "W2", "tit'],
    snapshot_path("works", 2): [
        {"title": "no id"},
        {"id": "W1", "title": "new"},
        {"id": "W1", "title": "newest"},
    ],
    "data/works/stray.gz": [{"id": "W8"}],
    "data/works/too/deep/0.gz": [{"id": "W9"}],
}
TABLE_SUBSET = ["concepts", "concepts_ancestors", "works"]


@pytest.fixture
def snapshot(tmp_path):
    return write_snapshot(tmp_path / "snapshot", FILES)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "tables")


def fail_on_table(table):
    def on_table(name):
        if name == table:
            raise InterruptedError

    return on_table


def test_writes_all_tables_with_schemas_even_without_input_files(
    spark, snapshot, output
):
    warehouse = convert(spark, snapshot, output)
    for table in CORE_TABLES:
        (path,) = warehouse.paths(table.name)
        assert pq.read_table(path.removeprefix("file:")).column_names == table.columns
    chunk = (
        pq.read_metadata(
            warehouse.read("works").inputFiles()[0].removeprefix("file://")
        )
        .row_group(0)
        .column(0)
    )
    assert (chunk.compression, chunk.statistics.min) == ("SNAPPY", "W1")


def test_keeps_first_record_and_child_rows_but_does_not_deduplicate_works(
    spark, snapshot, output, either_size
):
    warehouse = convert(spark, snapshot, output, tables=TABLE_SUBSET)
    assert rows_of(warehouse.read("concepts"), "id", "display_name") == [
        ("C1", "January"),
        ("C2", None),
    ]
    assert rows_of(warehouse.read("concepts_ancestors")) == [("C1", "C0")]
    assert rows_of(warehouse.read("works"), "title") == [
        ("new",),
        ("newest",),
        ("old",),
    ]
    assert rows_of(read_ledger(warehouse, QUARANTINE)) == [
        ("works", snapshot_path("works", 1), 3, "bad_json", '{"id": "W2", "tit'),
        ("works", snapshot_path("works", 2), 1, "no_id", '{"title": "no id"}'),
    ]


def test_converts_paths_that_spark_treats_as_hidden(
    spark, tmp_path, output, either_size
):
    names = ["a/0.gz", "a/_1.gz", "a/.2.gz", "a/10:30.gz", "_late/0.gz", ".old/_0.gz"]
    files = {
        f"data/works/{name}": [f'\ufeff{{"id": "{name}"}}', "{broken"] for name in names
    }
    warehouse = convert(
        spark, write_snapshot(tmp_path / "snapshot", files), output, tables=["works"]
    )
    assert rows_of(warehouse.read("works"), "id") == sorted(zip(names))
    assert rows_of(read_ledger(warehouse, QUARANTINE), "path", "line_no") == sorted(
        (path, 2) for path in files
    )


def test_rerun_overwrites_tables(spark, snapshot, output):
    convert(spark, snapshot, output, tables=TABLE_SUBSET)
    assert (
        convert(spark, snapshot, output, tables=TABLE_SUBSET).read("works").count() == 3
    )
    warehouse = convert(spark, snapshot, output, tables=TABLE_SUBSET, keep="latest")
    assert rows_of(warehouse.read("works"), "title") == [("newest",)]
    assert rows_of(warehouse.read("concepts_ancestors")) == [("C1", "C9")]


def test_strict_mode_reports_malformed_file_and_publishes_nothing(
    spark, snapshot, output
):
    with pytest.raises(BadLineError, match=f"line 3 of {snapshot_path('works', 1)}"):
        convert(spark, snapshot, output, tables=["works"], strict=True)
    assert Warehouse(spark, output).tables == []


def test_files_per_entity_limits_files_read(spark, snapshot, output, files_read):
    convert(spark, snapshot, output, tables=TABLE_SUBSET, files_per_entity=1)
    assert sorted(files_read) == [
        snapshot_path("concepts", 1),
        snapshot_path("works", 1),
    ]


@pytest.mark.parametrize(
    "options", [{"files_per_entity": -1}, {"keep": "best"}, {"tables": ["papers"]}]
)
def test_rejects_invalid_options(spark, snapshot, output, options):
    with pytest.raises(ValueError):
        convert(spark, snapshot, output, **options)


def test_resumed_run_skips_completed_entities(spark, snapshot, output, files_read):
    tables = [*TABLE_SUBSET, "works_mesh"]
    with pytest.raises(InterruptedError):
        convert(
            spark,
            snapshot,
            output,
            tables=tables,
            workers=1,
            on_table=fail_on_table("works"),
        )
    interrupted = Warehouse(spark, output)
    assert "concepts" in interrupted and "works" not in interrupted

    files_read.clear()
    resumed = convert(spark, snapshot, output, tables=tables, workers=1)
    assert files_read == [snapshot_path("works", 1), snapshot_path("works", 2)]
    assert resumed.paths("concepts") == interrupted.paths("concepts")
    assert [
        resumed.notes[entity_metadata_key(entity)]["run"]
        for entity in ("concepts", "works")
    ] == [1, 2]
    assert resumed.read("works").count() == 3
    assert resumed.superseded_paths() == []


def test_resumed_run_reprocesses_entity_with_changed_files(
    spark, snapshot, output, tmp_path
):
    with pytest.raises(InterruptedError):
        convert(
            spark,
            snapshot,
            output,
            tables=TABLE_SUBSET,
            workers=1,
            on_table=fail_on_table("works"),
        )
    write_snapshot(
        tmp_path / "snapshot", {snapshot_path("concepts", 3): [{"id": "C3"}]}
    )
    assert (
        convert(spark, snapshot, output, tables=TABLE_SUBSET).read("concepts").count()
        == 3
    )


def test_delta_processes_each_new_file_once(
    spark, snapshot, output, tmp_path, files_read
):
    def convert_delta(**options):
        files_read.clear()
        return convert(
            spark,
            Mirror(spark, snapshot),
            output,
            tables=TABLE_SUBSET,
            recent_only=True,
            **options,
        )

    first_delta = convert_delta()
    assert convert_delta().release == first_delta.release and files_read == []

    late_file = snapshot_path("works", 1, part=1)
    write_snapshot(
        tmp_path / "snapshot",
        {late_file: [{"id": "W1", "title": "late, in an old folder"}]},
    )
    with pytest.raises(InterruptedError):
        convert_delta(on_table=fail_on_table("works"))
    second_delta = convert_delta()
    assert files_read == [late_file]
    assert rows_of(second_delta.read("works"), "title") == [("late, in an old folder",)]
    assert second_delta.read("concepts").count() == 0


def test_rejects_delta_and_full_tables_in_same_folder(spark, snapshot, tmp_path):
    for delta_first in (True, False):
        output = str(tmp_path / str(delta_first))
        convert(spark, snapshot, output, tables=["works"], recent_only=delta_first)
        with pytest.raises(ValueError, match="delta"):
            convert(
                spark, snapshot, output, tables=["works"], recent_only=not delta_first
            )
