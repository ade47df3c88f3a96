"""Test physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from citeloom import settings
from citeloom.analytics import citations, institutions, lookups, publications
from citeloom.model import TABLES
from citeloom.operators.ordering import order_summary
from citeloom.plans.staging import EntityStaging
from citeloom.runs import updates
from citeloom.sources.corpus import Corpus
from citeloom.sources.records import flatten_records
from citeloom.sources.scratch import save, scratch_folder
from tests.support import get_executed_plan, sum_plan_metric, sample_folder


@pytest.fixture
def folder(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return sample_folder("sf0.001")


def get_scanned_columns(plan):
    return {
        frozenset(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (\S+)", plan)
    }


def test_top_row_scan_prunes_abstracts_unless_needed(spark, folder):
    scanned_columns = get_scanned_columns(
        get_executed_plan(publications.open_access_by_year(spark, folder))
    )
    assert {
        "id",
        "cited_by_count",
        "doi",
        "title",
        "display_name",
        "publication_year",
    } in scanned_columns


def test_id_filter_is_pushed_down_to_large_table_scan(spark, folder, as_if_large):
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(id, ",
        get_executed_plan(lookups.work_lookup(spark, folder)),
    )


def test_small_lookup_from_large_input_is_broadcast(
    spark, folder, as_if_large, configure
):
    configure(settings.BROADCAST_BYTES.key, 100_000)
    plan = get_executed_plan(institutions.country_collaboration(spark, folder))
    assert (
        "BroadcastHashJoin [institution_id" in plan
        and "hashpartitioning(institution_id" not in plan
    )


def test_upsert_does_not_shuffle_existing_rows(spark, folder, as_if_large, configure):
    for key in (settings.BROADCAST_BYTES.key, "spark.sql.autoBroadcastJoinThreshold"):
        configure(key, 20_000)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        updates.upsert_works(spark, folder)
    )


def test_order_summary_shuffles_only_boundary_keys(spark):
    summary = order_summary(save(spark.range(100_000, numPartitions=4)), ["id"])
    assert (
        summary.collect() == [(100_000, 0, 99_999, 0)]
        and sum_plan_metric(summary, "shuffleRecordsWritten") < 20
    )


def test_institution_and_total_sketches_share_one_scan(spark, folder):
    assert "works_authorships" not in get_executed_plan(
        institutions.approx_institution_authors(spark, folder)
    )


def test_citation_counts_need_two_shuffles_and_no_join(spark, folder):
    plan = get_executed_plan(citations.citation_counts(spark, folder))
    assert plan.count("Exchange") == 2 and "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        publications.open_access_locations,
        publications.journal_issues,
        publications.related_work_recommendations,
    ],
)
def test_latest_record_tables_do_not_reparse_snapshot_lines(spark, folder, query):
    assert "snapshot_lines.parquet" not in get_executed_plan(query(spark, folder))


def test_child_table_scans_only_its_own_staging_column(spark, folder):
    tables = [
        TABLES[name]
        for name in ("works", "works_authorships", "works_referenced_works")
    ]
    with scratch_folder(spark, "stage") as scratch_dir:
        staging = EntityStaging(
            Corpus(spark, folder).lines("works"), tables, scratch_dir
        )
        plan = get_executed_plan(flatten_records(staging.records(), tables[-1]))
    assert get_scanned_columns(plan) == {
        frozenset({"id", "status", "works_referenced_works"})
    }
    assert "Exchange" not in plan and "from_json" not in plan
