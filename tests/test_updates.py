"""Tests for upserts and incremental refreshes. All records and malformed lines are synthetic."""

from __future__ import annotations

import duckdb
import pytest

from citeloom.plans.citation_totals import (
    CITATION_TOTALS_TABLE,
    build_citation_totals,
    update_citation_totals,
)
from citeloom.plans.convert import convert
from citeloom.plans.layout import sort_folder
from citeloom.plans.merge import replace_rows, upsert
from citeloom.plans.refresh import refresh
from citeloom.sources.corpus import Corpus
from citeloom.sources.literals import create_local_df
from citeloom.sources.mirror import Mirror
from citeloom.sources.records import LINE_SCHEMA
from citeloom.sources.warehouse import Warehouse
from tests.support import (
    to_archive_rows,
    fail_after_write,
    rows_of,
    snapshot_path,
    write_folder,
    write_snapshot,
)

REFERENCES_TABLE = "works_referenced_works"


def work(work_id, title, *referenced_ids):
    return {"id": work_id, "title": title, "referenced_works": list(referenced_ids)}


def collect_works_tables(spark, warehouse_root):
    warehouse = Warehouse(spark, str(warehouse_root))
    return {
        table: rows_of(warehouse.read(table))
        for table in warehouse.tables
        if "works" in table
    }


@pytest.fixture
def loaded(tmp_path):
    works = [
        ("W1", None, "old"),
        ("W1", None, "older"),
        ("W2", None, "twice"),
        ("W2", None, "twice"),
    ]
    references = [("W1", "X"), ("W1", "Y"), ("W2", "X"), ("W2", "X")]
    return write_folder(
        tmp_path / "loaded", works=works, works_referenced_works=references
    )


@pytest.fixture
def newer(spark):
    records = [
        work("W1", "superseded", "Q"),
        work("W1", None),
        work("W3", "new", "X", "Z", "Z"),
        "{broken",
    ]
    return create_local_df(
        spark, to_archive_rows({snapshot_path("works"): records}), LINE_SCHEMA
    )


def test_upsert_replaces_whole_records_and_is_idempotent(
    spark, loaded, newer, either_size
):
    def run_upsert():
        return upsert(
            Warehouse(spark, loaded), newer, "works", tables=["works", REFERENCES_TABLE]
        )

    assert rows_of(run_upsert()) == [("W1",), ("W3",)]
    merged = collect_works_tables(spark, loaded)
    assert [(row[0], row[2]) for row in merged["works"]] == [
        ("W1", None),
        *[("W2", "twice")] * 2,
        ("W3", "new"),
    ]
    assert merged[REFERENCES_TABLE] == [
        ("W2", "X"),
        ("W2", "X"),
        ("W3", "X"),
        ("W3", "Z"),
        ("W3", "Z"),
    ]
    assert [row[-1] for row in merged["quarantine_works"]] == ["{broken"]
    run_upsert()
    assert collect_works_tables(spark, loaded) == merged


def test_interrupted_upsert_leaves_tables_unchanged(spark, loaded, newer):
    tables_before = collect_works_tables(spark, loaded)
    with fail_after_write(REFERENCES_TABLE), pytest.raises(InterruptedError):
        upsert(Warehouse(spark, loaded), newer, "works")
    assert collect_works_tables(spark, loaded) == tables_before
    assert Warehouse(spark, loaded).superseded_paths() == []


def test_tidy_upsert_deduplicates_and_sorts_by_id(spark, loaded, newer):
    warehouse = Warehouse(spark, loaded)
    upsert(warehouse, newer, "works", tables=["works"], tidy=True)
    assert [row.id for row in warehouse.read("works").collect()] == ["W1", "W2", "W3"]


def test_replacing_one_percent_of_ids_adds_under_ten_percent_storage(
    spark, tmp_path, as_if_large
):
    def get_stored_bytes():
        return sum(
            file.stat().st_size for file in tmp_path.rglob("*") if file.is_file()
        )

    def build_works_df(ids_df, version):
        return ids_df.selectExpr(
            "string(id) AS id",
            "sha2(string(id), 256) AS title",
            f"{version} AS cited_by_count",
        )

    warehouse = Warehouse(spark, str(tmp_path / "a [b]+c"))
    with warehouse.draft() as draft:
        draft.write("works", build_works_df(spark.range(20_000, numPartitions=4), 0))
    table_bytes, expected = get_stored_bytes(), dict.fromkeys(
        map(str, range(20_000)), 0
    )
    for version, (delete_start, insert_start) in enumerate(
        [(0, 0), (0, 0), (1, 20_000), (2, 1)], start=1
    ):
        bytes_before = get_stored_bytes()
        deleted_ids, inserted_ids = (
            range(start, start + 20_000, 100) for start in (delete_start, insert_start)
        )
        with warehouse.draft() as draft:
            deletes_df, inserts_df = (
                build_works_df(spark.range(ids.start, ids.stop, ids.step), version)
                for ids in (deleted_ids, inserted_ids)
            )
            replace_rows(draft, "works", deletes_df.select("id"), inserts_df)
        expected = {
            key: value for key, value in expected.items() if int(key) not in deleted_ids
        }
        expected |= dict.fromkeys(map(str, inserted_ids), version)
        assert get_stored_bytes() - bytes_before < table_bytes / 10

    assert warehouse.superseded_paths() == []
    for has_replaced_rows in (True, False):
        reopened = Warehouse(spark, warehouse.root)
        assert reopened.has_replaced_rows("works") == has_replaced_rows
        assert rows_of(reopened.read("works"), "id", "cited_by_count") == sorted(
            expected.items()
        )
        sort_folder(spark, warehouse.root)


def test_replace_rows_compacts_table_at_max_parts(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("citeloom.plans.merge.MAX_PARTS", 2)
    warehouse = Warehouse(spark, str(tmp_path))
    part_counts = []
    for start in range(3):
        with warehouse.draft() as draft:
            replace_rows(
                draft,
                "numbers",
                spark.range(start, start + 2),
                spark.range(start, start + 2),
            )
        part_counts.append(len(warehouse.paths("numbers")))
    assert part_counts == [1, 2, 1] and rows_of(warehouse.read("numbers")) == list(
        zip(range(4))
    )


def test_incremental_citation_totals_match_full_recount(spark, loaded, newer):
    warehouse = Warehouse(spark, loaded)
    build_citation_totals(warehouse)
    changed_totals = rows_of(update_citation_totals(warehouse, newer))
    assert changed_totals == [("X", 2, 1, 1, 2), ("Y", 1, 0, 1, 0), ("Z", 0, 1, 0, 1)]
    assert rows_of(update_citation_totals(warehouse, newer)) == []
    assert rows_of(warehouse.read(CITATION_TOTALS_TABLE)) == [("X", 2), ("Z", 1)]


OLDEST, IDLE, REWRITTEN, REMOVED, NEW = (
    snapshot_path("works", day) for day in range(2, 7)
)
LATE_ARRIVING_PATH = snapshot_path("works", 1)
UNCHANGED_FILES = {
    OLDEST: [work("falls back", "older", "A"), work("outranks late", "stays", "B")],
    IDLE: [work("idle", "stays", "C"), work("revised", "old", "D")],
    snapshot_path("topics"): [{"id": "T1"}],
}
FILES_BEFORE_SYNC = UNCHANGED_FILES | {
    REWRITTEN: [work("dropped", "gone", "E"), "{was broken", work("same", "same", "F")],
    REMOVED: [work("falls back", "newer", "G"), work("moves", "same", "H")],
}
FILES_AFTER_SYNC = UNCHANGED_FILES | {
    LATE_ARRIVING_PATH: [work("outranks late", "loses", "I")],
    REWRITTEN: [work("same", "same", "F")],
    NEW: [
        work("moves", "same", "H"),
        work("revised", "new"),
        work("added", "new", "J"),
        "{is broken",
    ],
}


def test_refresh_matches_full_rebuild_and_reads_only_required_files(
    spark, tmp_path, files_read, either_size
):
    options = {"tables": ["topics", "works", REFERENCES_TABLE], "keep": "latest"}
    warehouse = convert(
        spark,
        write_snapshot(tmp_path / "before", FILES_BEFORE_SYNC),
        str(tmp_path / "tables"),
        **options,
    )
    mirror = Mirror(spark, write_snapshot(tmp_path / "after", FILES_AFTER_SYNC))
    initial_release = warehouse.release
    with fail_after_write("files_works"), pytest.raises(InterruptedError):
        refresh(mirror, warehouse)
    assert Warehouse(spark, warehouse.root).release == initial_release

    files_read.clear()
    assert rows_of(refresh(mirror, warehouse), "id", "change") == [
        ("added", "inserted"),
        ("dropped", "deleted"),
        ("falls back", "updated"),
        ("revised", "updated"),
    ]
    assert sorted(files_read) == [LATE_ARRIVING_PATH, OLDEST, REWRITTEN, NEW]
    assert warehouse.release.number == initial_release.number + 1
    assert warehouse.release.paths["topics"] == initial_release.paths["topics"]

    assert rows_of(refresh(mirror, warehouse)) == []
    assert warehouse.release.number == initial_release.number + 1
    convert(spark, mirror, str(tmp_path / "rebuilt"), **options)
    assert collect_works_tables(spark, tmp_path / "tables") == collect_works_tables(
        spark, tmp_path / "rebuilt"
    )


def test_refresh_of_default_conversion_matches_rebuild_and_skips_unchanged_works(
    spark, tmp_path, files_read, either_size
):
    tables = ["topics", "works", REFERENCES_TABLE]
    earlier_topic_file = {
        snapshot_path("topics", 0): [{"id": "T1", "display_name": "earlier"}]
    }
    snapshots = [
        FILES_BEFORE_SYNC | earlier_topic_file,
        FILES_AFTER_SYNC,
        {path: FILES_AFTER_SYNC[path] for path in (LATE_ARRIVING_PATH, IDLE)},
        FILES_AFTER_SYNC | earlier_topic_file,
    ]
    mirrors = [
        Mirror(spark, write_snapshot(tmp_path / f"state{i}", files))
        for i, files in enumerate(snapshots)
    ]
    warehouse = convert(spark, mirrors[0], str(tmp_path / "tables"), tables=tables)
    for i in range(1, len(snapshots)):
        files_read.clear()
        refresh(mirrors[i], warehouse)
        assert all(
            snapshots[i][path] != snapshots[i - 1].get(path)
            for path in files_read
            if "works" in path
        )
        rebuilt = convert(
            spark, mirrors[i], str(tmp_path / f"rebuilt{i}"), tables=tables
        )
        for table in (*tables, "quarantine_works", "origins_works"):
            assert rows_of(warehouse.read(table)) == rows_of(rebuilt.read(table))
    (latest_df,) = Corpus(spark, warehouse.root).latest(
        {REFERENCES_TABLE: ["referenced_work_id"]}
    )
    assert rows_of(latest_df, "referenced_work_id") == list(zip("ABCFHJ"))


def test_refresh_of_keep_all_conversion_raises_after_upsert(spark, tmp_path, newer):
    mirror = Mirror(spark, write_snapshot(tmp_path / "snapshot", FILES_BEFORE_SYNC))
    warehouse = convert(spark, mirror, str(tmp_path / "tables"), tables=["works"])
    upsert(warehouse, newer, "works")
    with pytest.raises(ValueError, match="traced"):
        refresh(mirror, warehouse)


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_pinned_table_paths_are_stable_across_convert_sort_and_refresh(
    spark, tmp_path, configure, scheme
):
    configure("fs.viewfs.mounttable.catalog.link./mounted", tmp_path.as_uri())
    root = {"file": str(tmp_path), "viewfs": "viewfs://catalog/mounted"}[scheme]

    def query_referenced_ids():
        query = f"SELECT referenced_work_id FROM '{tmp_path}/tables/{REFERENCES_TABLE}.parquet/*.parquet'"
        return "".join(work_id for (work_id,) in duckdb.sql(query).fetchall())

    for name, files in (("before", FILES_BEFORE_SYNC), ("after", FILES_AFTER_SYNC)):
        write_snapshot(tmp_path / name, files)
    convert(
        spark,
        f"{root}/before",
        f"{root}/tables",
        tables=["works", REFERENCES_TABLE],
        keep="latest",
        pinned=True,
    )
    assert sorted(query_referenced_ids()) == list("BCDEFGH")
    sort_folder(spark, f"{root}/tables")
    assert query_referenced_ids() == "EGCHBDF"
    refresh(Mirror(spark, f"{root}/after"), Warehouse(spark, f"{root}/tables"))
    assert sorted(query_referenced_ids()) == list("ABCFHJ")


def test_refresh_raises_if_previously_converted_table_would_go_stale(spark, tmp_path):
    mirror = Mirror(spark, write_snapshot(tmp_path / "snapshot", FILES_BEFORE_SYNC))
    for table in ("works", REFERENCES_TABLE):
        warehouse = convert(
            spark, mirror, str(tmp_path / "tables"), tables=[table], keep="latest"
        )
    with pytest.raises(ValueError, match="works would go stale"):
        refresh(mirror, warehouse)
