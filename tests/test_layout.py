"""Verify the on-disk layout of sorted tables with independent Parquet readers."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from citeloom.operators import sizing
from citeloom.plans.layout import (
    TableLayout,
    ValidationError,
    sort_and_promote,
    sort_folder,
    write_secondary_copy,
)
from citeloom.plans.merge import copy_tables
from citeloom.plans.skipping import estimate_lookup_costs
from citeloom.runs.sorting import sort_skipping_report
from citeloom.sources.corpus import Corpus
from citeloom.sources.literals import create_local_df
from citeloom.sources.warehouse import ROW_INDEX, Warehouse
from tests.support import rows_of, sample_folder, write_folder

AUTHORSHIPS = [(f"W{i % 97}", None, f"A{i % 31}", None, None) for i in range(1200)]
AUTHORSHIPS += [("W50", None, "A1", None, None)] * 1200
AUTHORSHIPS += [
    (None, None, "A1", None, None),
    ("W1", None, None, None, None),
    ("\U0001d6fc", None, "～", None, None),
]


@pytest.fixture
def folder(tmp_path):
    shuffled = random.Random(0).sample(AUTHORSHIPS, len(AUTHORSHIPS))
    return write_folder(
        tmp_path / "source",
        works_authorships=shuffled,
        works=[("W2",), ("W1",), ("W2",), ("W3",)],
    )


def list_parquet_files(spark, folder, table):
    (path,) = Warehouse(spark, str(folder)).paths(table)
    return sorted(Path(path.removeprefix("file:")).glob("*.parquet"))


def test_sort_order_row_groups_and_bloom_filters(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "MIN_TASK_BYTES", 1)
    paths_before = set(Path(folder).rglob("*"))
    sort_folder(
        spark,
        folder,
        str(tmp_path / "sorted"),
        only="works_authorships",
        row_group_rows=200,
    )
    files = list_parquet_files(spark, tmp_path / "sorted", "works_authorships")
    rows_by_file = [
        [tuple(row.values()) for row in pq.read_table(file).to_pylist()]
        for file in files
    ]

    assert sum(rows_by_file, []) == sorted(
        AUTHORSHIPS, key=lambda row: [(key is None, key) for key in (row[0], row[2])]
    )
    assert (
        max(map(len, rows_by_file)) < 1000
    ), "identical rows should be spread over several files"
    row_group_stats = duckdb.sql(
        """SELECT max(row_group_num_rows), bool_and(bloom_filter_offset IS NOT NULL AND stats_min_value IS NOT NULL),
                  list(DISTINCT compression) FROM parquet_metadata($files) WHERE path_in_schema = 'work_id'""",
        params={"files": list(map(str, files))},
    )
    assert row_group_stats.fetchall() == [(200, True, ["SNAPPY"])]
    assert set(Path(folder).rglob("*")) == paths_before


def test_default_row_group_sizes():
    sizes = [
        TableLayout.of(name).row_group_rows
        for name in ("works", "works_mesh", "authors", "authors_ids", "topics")
    ]
    assert sizes == [100_000, 100_000, 100_000, 50_000, 50_000]


def test_sort_skips_missing_tables_and_rejects_invalid_arguments(
    spark, folder, tmp_path
):
    assert sort_folder(spark, folder, only="topics") == {"topics": "skipped"}
    with pytest.raises(ValueError, match="unknown table"):
        sort_folder(spark, folder, only="papers")
    with pytest.raises(ValueError, match="row group"):
        sort_folder(spark, folder, row_group_rows=0)
    with pytest.raises(FileNotFoundError):
        sort_folder(spark, str(tmp_path / "nowhere"))


def test_interrupted_in_place_sort_preserves_original_table(spark, folder):
    def interrupt(table):
        raise InterruptedError

    paths_before = set(Path(folder).rglob("*"))
    with pytest.raises(InterruptedError):
        sort_folder(spark, folder, only="works", before_publish=interrupt)
    assert set(Path(folder).rglob("*")) == paths_before
    sort_folder(spark, folder, folder, only="works")
    assert pq.read_table(list_parquet_files(spark, folder, "works"))[
        "id"
    ].to_pylist() == ["W1", "W2", "W2", "W3"]


def test_promotion_replaces_production_table_and_empties_staging_folder(
    spark, folder, tmp_path
):
    sort_and_promote(Warehouse(spark, folder), "works", str(tmp_path / "trial"))
    assert pq.read_table(list_parquet_files(spark, folder, "works"))[
        "id"
    ].to_pylist() == ["W1", "W2", "W2", "W3"]
    assert list((tmp_path / "trial").iterdir()) == []


@pytest.mark.parametrize(
    ("faulty_sort", "complaint"),
    [
        (lambda df: df, "out of order"),
        (lambda df: df.distinct().orderBy("id"), "lost, added or repeated"),
        (
            lambda df: df.withColumn("title", lit("")).orderBy("id"),
            "lost, added or repeated",
        ),
        (lambda df: df.drop("title").orderBy("id"), "columns changed"),
    ],
)
def test_invalid_staged_table_is_not_promoted(
    spark, folder, tmp_path, monkeypatch, faulty_sort, complaint
):
    monkeypatch.setattr(
        TableLayout, "arrange", lambda layout, df: faulty_sort(df.drop(ROW_INDEX))
    )
    with pytest.raises(ValidationError, match=complaint):
        sort_and_promote(Warehouse(spark, folder), "works", str(tmp_path / "trial"))
    assert Warehouse(spark, folder).release.number == 0


def test_secondary_copy_serves_lookups_until_base_table_changes(spark, folder):
    def get_input_file():
        return (
            Corpus(spark, folder)
            .ordered_by("works_authorships", "author_id")
            .inputFiles()[0]
        )

    write_secondary_copy(spark, folder, "works_authorships_by_author")
    assert "by_author.parquet" in get_input_file()
    warehouse = Warehouse(spark, folder)
    with warehouse.draft() as draft:
        draft.append("works_authorships", warehouse.read("works_authorships").limit(1))
    assert "by_author.parquet" not in get_input_file()


def test_lookup_costs_match_brute_force(spark, either_size):
    bounds = [("a", "c"), ("c", "c"), ("b", "x"), ("y", "z"), (None, None), ("", "a")]
    keys = ["", "a", "c", "d", "xx"]
    row_groups_df = create_local_df(
        spark,
        [
            (label, "file", i, 10 + i, 1, *min_max)
            for label in "pq"
            for i, min_max in enumerate(bounds)
        ],
        "label string, file string, row_group int, row_count bigint, stored_bytes bigint, low string, high string",
    )
    lookup_keys_df = create_local_df(
        spark, [("p", key) for key in keys], "label string, key string"
    )
    read_counts = [
        sum(low is None or low <= key <= high for key in keys) for low, high in bounds
    ]
    assert rows_of(
        estimate_lookup_costs(row_groups_df, lookup_keys_df, ["label"]),
        "label",
        "row_groups_read",
        "rows_read",
    ) == [
        (
            "p",
            sum(read_counts),
            sum(count * (10 + i) for i, count in enumerate(read_counts)),
        ),
        ("q", 0, 0),
    ]


def test_skipping_report_recommends_sorting_only_unsorted_tables(spark, tmp_path):
    source = Warehouse(spark, sample_folder("sf0.01"))
    with Warehouse(spark, str(tmp_path)).draft() as draft:
        TableLayout(("id",), 100).write(draft, "works", source.read("works"))
        for name in ("works_authorships", "lookup_requests"):
            draft.write(name, source.read(name))
    rows = sort_skipping_report(spark, str(tmp_path), row_group_rows=100).collect()
    report = {(row.lookup_column, row.layout): row for row in rows}

    assert not report["id", "before"].sort_advised
    for column in ("work_id", "author_id"):
        before = report[column, "before"]
        after = report[column, "after"]
        assert (
            before.sort_advised and before.share_read > 0.9 and after.share_read < 0.1
        )
        assert (
            before.row_count
            == after.row_count
            == source.read("works_authorships").count()
        )


def test_sorted_tables_match_predicted_costs_and_need_no_further_sort(spark, tmp_path):
    predicted_df = sort_skipping_report(spark, sample_folder("sf0.01")).filter(
        "layout = 'after'"
    )
    copy_tables(
        Warehouse(spark, sample_folder("sf0.01")), str(tmp_path), ["lookup_requests"]
    )
    sort_folder(spark, sample_folder("sf0.01"), str(tmp_path))
    write_secondary_copy(spark, str(tmp_path), "works_authorships_by_author")
    report_df = sort_skipping_report(spark, str(tmp_path))
    cost_columns = (
        "lookup_column",
        "files",
        "row_groups",
        "row_count",
        "row_groups_read",
        "rows_read",
    )
    assert rows_of(report_df.filter("layout = 'before'"), *cost_columns) == rows_of(
        predicted_df, *cost_columns
    )
    assert rows_of(report_df, "sort_advised") == [(False,)] * 6


def test_skipping_report_is_empty_for_empty_tables(spark, empty_folder):
    assert sort_skipping_report(spark, empty_folder).collect() == []
