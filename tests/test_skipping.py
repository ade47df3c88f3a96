"""Test data skipping for lookups in sorted tables, measured by scan output row counts."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from citeloom.analytics import citations, lookups, lookups_sql
from citeloom.operators import key_ranges
from citeloom.operators.joins import KeySet, rows_matching
from citeloom.plans.identifiers import IDENTIFIER_INDEX_TABLE, write_identifier_index
from citeloom.plans.layout import TableLayout, write_secondary_copy
from citeloom.plans.merge import copy_tables
from citeloom.sources.literals import create_local_df
from citeloom.sources.scratch import save
from citeloom.sources.warehouse import Warehouse
from tests.support import PREFIX, assert_matches_sql, sum_plan_metric, rows_of

ROWS_PER_GROUP = 5_000
IDS = sorted(f"{PREFIX}W{number * 7}" for number in range(40 * ROWS_PER_GROUP))


@pytest.fixture(scope="module")
def sorted_ids(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("sorted")))
    with warehouse.draft() as draft:
        single_partition_df = create_local_df(spark, zip(IDS), "id string").coalesce(1)
        draft.write(
            "ids",
            single_partition_df,
            TableLayout(("id",), ROWS_PER_GROUP).parquet_options(),
        )
    return warehouse.read("ids")


@pytest.fixture
def tables_searched(monkeypatch):
    """Record the table directory and key column of every ``KeySet.rows_of`` lookup."""
    searched, original_rows_of = set(), KeySet.rows_of

    def rows_of_spy(key_set, table, column):
        searched.update((file.split("/")[-2], column) for file in table.inputFiles())
        return original_rows_of(key_set, table, column)

    monkeypatch.setattr(KeySet, "rows_of", rows_of_spy)
    return searched


@pytest.mark.parametrize("wanted", [2, 200, 2_001, 5_000, 10_000])
def test_lookup_scans_only_matching_row_groups_for_any_key_count(
    spark, sorted_ids, as_if_large, wanted
):
    step = 2 * ROWS_PER_GROUP // wanted
    ids = IDS[:ROWS_PER_GROUP:step] + IDS[-ROWS_PER_GROUP::step]
    matched_df = rows_matching(
        sorted_ids, "id", create_local_df(spark, zip(ids), "id string")
    )
    assert rows_of(matched_df) == list(zip(ids))
    assert sum_plan_metric(
        matched_df, "numOutputRows", "Scan"
    ) <= 2 * ROWS_PER_GROUP + len(ids)


def test_lookup_matches_edge_case_keys_with_few_ranges(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 3)
    keys = ["", "\0", "it's \\ ${odd}", "～", "\U0001d6fc", "x" * 100, "x" * 100 + "y"]
    saved_df = save(
        create_local_df(spark, zip([None, "between", "z", *keys]), "id string")
    )
    assert rows_of(
        rows_matching(saved_df, "id", create_local_df(spark, zip(keys), "id string"))
    ) == sorted(zip(keys))


@given(st.sets(st.text(max_size=3), max_size=30))
def test_ranges_are_ordered_bounded_and_cover_every_key(generated_keys):
    keys = generated_keys | set(IDS[:600])
    ranges = key_ranges.coalesce_ranges([(key, key) for key in keys])
    bounds = [bound for key_range in ranges for bound in key_range]
    assert len(ranges) == key_ranges.MAX_RANGES and bounds == sorted(bounds)
    assert all(
        any(low <= key <= high for low, high in ranges) for key in generated_keys
    )


def test_citation_hops_use_secondary_copy_for_citing_works(
    spark, odd_folder, tmp_path, tables_searched
):
    copy_tables(Warehouse(spark, odd_folder), str(tmp_path), ["works_referenced_works"])
    write_secondary_copy(spark, str(tmp_path), "works_referenced_works_by_cited")
    citations.citation_hops(spark, str(tmp_path), steps=1, works=["W1"])
    assert tables_searched == {
        ("works_referenced_works.parquet", "work_id"),
        ("works_referenced_works_by_cited.parquet", "referenced_work_id"),
    }


def test_identifier_lookup_uses_index_unless_stale(
    spark, odd_folder, tmp_path, tables_searched
):
    warehouse = copy_tables(
        Warehouse(spark, odd_folder),
        str(tmp_path),
        ["snapshot_lines", "lookup_requests"],
    )
    write_identifier_index(spark, warehouse.root)
    assert_matches_sql(
        lookups.doi_pmid_lookup(spark, warehouse.root),
        lookups_sql.DOI_PMID_LOOKUP_SQL,
        odd_folder,
    )
    assert (f"{IDENTIFIER_INDEX_TABLE}.parquet", "key") in tables_searched

    with warehouse.draft() as draft:
        draft.write("snapshot_lines", warehouse.read("snapshot_lines").limit(0))
    assert (
        lookups.doi_pmid_lookup(spark, warehouse.root).filter("matches > 0").isEmpty()
    )
