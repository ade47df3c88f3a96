"""Test snapshot mirrors, warehouses and scratch storage."""

from __future__ import annotations

import gzip
import zlib
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citeloom.operators import sizing
from citeloom.sources import mirror as mirror_module
from citeloom.sources.files import FileStore
from citeloom.sources.literals import create_local_df
from citeloom.sources.mirror import Mirror, write_mirror
from citeloom.sources.records import LINE_SCHEMA
from citeloom.sources.scratch import save_with_count, shared_scratch_root
from citeloom.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support import rows_of, snapshot_path, write_folder, write_snapshot


def publish_test_tables(warehouse, **row_counts):
    with warehouse.draft() as draft:
        for table, row_count in row_counts.items():
            draft.write(table, warehouse.spark.range(row_count, numPartitions=1))


@pytest.mark.parametrize(
    "name",
    [
        "a [b]+%2F c/é*.gz",
        "a/_1.gz",
        "a/.2.gz",
        "_late/0.gz",
        ".a/0.gz",
        "9:00/10:30.gz",
    ],
)
def test_lines_round_trip_through_gzip_files(spark, tmp_path, name):
    path = f"data/works/{name}"
    lines = [
        (path, 9, 'last "é"\r'),
        (path, 2, ""),
        (path, 5, "a\rb\t"),
        ("data/works/stray.gz", 1, "left out"),
    ]
    mirror = write_mirror(
        create_local_df(spark, lines, LINE_SCHEMA), str(tmp_path / "a mirror")
    )

    assert (
        gzip.decompress((tmp_path / "a mirror" / path).read_bytes()).decode()
        == '\na\rb\t\nlast "é"\r\n'
    )
    assert rows_of(mirror.listing(), "entity", "path") == [("works", path)]
    assert mirror.lines([path]).orderBy("line_no").select("path", "line").collect() == [
        (path, line) for _, _, line in sorted(lines[:3])
    ]


def test_large_file_is_written_as_single_multi_member_gzip(
    spark, tmp_path, as_if_large
):
    path = "data/works/a [b]+%2F c/é.gz"
    lines = spark.range(5000).selectExpr(
        f"'{path}' AS path", "(id * 7) % 5000 AS line_no", "string(line_no) AS line"
    )
    with mock.patch.object(sizing, "MIN_TASK_BYTES", 1):
        mirror = write_mirror(lines, str(tmp_path))

    compressed = (tmp_path / path).read_bytes()
    expected = [str(number) for number in range(5000)]
    assert (
        zlib.decompress(compressed, wbits=31).count(b"\n") < 2500
    ), "the first gzip member should be only a piece"
    assert gzip.decompress(compressed).decode().split() == expected
    assert [
        row.line for row in mirror.lines([path]).orderBy("line_no").collect()
    ] == expected


def test_write_mirror_rejects_overwrites_and_path_traversal(spark, tmp_path):
    root = write_snapshot(tmp_path, {snapshot_path("works"): ["old"]})
    with pytest.raises(FileExistsError):
        write_mirror(
            create_local_df(spark, [(snapshot_path("works"), 1, "new")], LINE_SCHEMA),
            root,
        )
    with pytest.raises(ValueError, match="leaves its folder"):
        write_mirror(
            create_local_df(spark, [("data/works/../x.gz", 1, "new")], LINE_SCHEMA),
            root,
        )
    assert [gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.gz")] == [
        b"old\n"
    ]


def test_oversized_file_is_repartitioned_across_all_tasks(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(mirror_module, "MIN_OUTSIZED_BYTES", 0)
    large_path = snapshot_path("works", 1)
    small_path = snapshot_path("works", 2)
    root = write_snapshot(
        tmp_path, {large_path: map(str, range(2000)), small_path: ["only"]}
    )
    lines = (
        Mirror(spark, root)
        .lines([large_path, small_path])
        .selectExpr("path", "spark_partition_id() AS task")
    )
    line_counts = lines.groupBy("path", "task").count().collect()
    assert sum(row["count"] for row in line_counts) == 2001
    assert max(row["count"] for row in line_counts) < 700


def test_mirror_listing_raises_without_data_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Mirror(spark, str(tmp_path)).listing()


def test_tables_are_published_atomically_with_snapshot_isolation(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    publish_test_tables(warehouse, a=1)
    with warehouse.draft() as draft:
        draft.write("a", spark.range(2))
        draft.write("b", spark.range(3))
        early_reader = Warehouse(spark, str(tmp_path))
    late_reader = Warehouse(spark, str(tmp_path))
    assert {
        table: early_reader.read(table).count() for table in early_reader.tables
    } == {"a": 1}
    assert {table: late_reader.read(table).count() for table in late_reader.tables} == {
        "a": 2,
        "b": 3,
    }


def test_failed_draft_is_rolled_back(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    publish_test_tables(warehouse, a=1)
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(KeyboardInterrupt), warehouse.draft() as draft:
        draft.write("a", spark.range(2))
        raise KeyboardInterrupt
    assert set(tmp_path.rglob("*")) == paths_before


def test_write_based_on_stale_table_version_is_rejected(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    publish_test_tables(first_writer, a=1)
    with pytest.raises(ConcurrentWriteError):
        publish_test_tables(second_writer, a=2)
    publish_test_tables(second_writer, b=3)
    assert [second_writer.read(table).count() for table in second_writer.tables] == [
        1,
        3,
    ]
    assert second_writer.superseded_paths() == []


def test_superseded_data_is_listed_and_retained(spark, tmp_path):
    warehouse = Warehouse(spark, write_folder(tmp_path, works=[("W1",)]))
    assert rows_of(warehouse.read("works"), "id") == [("W1",)]
    publish_test_tables(warehouse, works=2)
    (superseded_path,) = warehouse.superseded_paths()
    assert rows_of(spark.read.parquet(f"{superseded_path}/works.parquet"), "id") == [
        ("W1",)
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "works.parquet"))) == [(0,), (1,)]


@pytest.mark.parametrize("renames_done", [1, 2])
def test_pinned_table_recovers_from_crash_between_renames(
    spark, tmp_path, renames_done
):
    warehouse = Warehouse(spark, write_folder(tmp_path, works=[("W1",)]))
    original_move = FileStore.move
    moves = []

    def failing_move(store, source, target):
        if len(moves) == renames_done:
            raise InterruptedError
        moves.append(original_move(store, source, target))

    with mock.patch.object(FileStore, "move", failing_move), pytest.raises(
        InterruptedError
    ):
        publish_test_tables(warehouse, works=2)
    reopened = Warehouse(spark, str(tmp_path))
    assert reopened.read("works").count() == 2
    publish_test_tables(reopened, other=1)
    assert spark.read.parquet(str(tmp_path / "works.parquet")).count() == 2


def test_externally_written_table_is_read_or_raises_conflict(spark, tmp_path):
    publish_test_tables(
        Warehouse(spark, write_folder(tmp_path / "tables")), works=2, numbers=2
    )
    (tmp_path / "tables" / "works.parquet").rename(tmp_path / "former works")
    for table in ("works", "numbers"):
        pq.write_table(
            pa.table({"id": ["outside"]}), tmp_path / "tables" / f"{table}.parquet"
        )
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    assert rows_of(warehouse.read("works")) == [("outside",)]
    with pytest.raises(ConcurrentWriteError, match="numbers.parquet was put beside"):
        warehouse.read("numbers")


def test_save_with_count_writes_to_shared_scratch_directory(spark):
    saved_df, even_count = save_with_count(spark.range(5), where="id % 2 = 0")
    assert (saved_df.count(), even_count) == (5, 3)
    assert all(
        shared_scratch_root(spark).removeprefix("file:") in file
        for file in saved_df.inputFiles()
    )


def test_cluster_requires_configured_shared_scratch_directory():
    def create_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_scratch_root(
            create_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_scratch_root(create_fake_session({}))
