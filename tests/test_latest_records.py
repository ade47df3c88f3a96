"""Test that queries on the latest record per id never include data from older versions, using synthetic records."""

from __future__ import annotations

import pytest

from citeloom import settings
from citeloom.analytics import lookups, publications, subjects
from citeloom.model import tables_of
from citeloom.plans.archive import archive_mirror
from citeloom.plans.convert import convert
from citeloom.plans.merge import upsert
from citeloom.plans.refresh import refresh
from citeloom.sources.literals import create_local_df
from citeloom.sources.mirror import Mirror
from citeloom.sources.records import LINE_SCHEMA
from citeloom.sources.warehouse import Warehouse
from tests.support import (
    PREFIX,
    to_archive_rows,
    rows_of,
    snapshot_path,
    write_folder,
    write_snapshot,
)


def work(title, *child_ids):
    """Build a W1 record with a location, MeSH heading, concept, funder and related work for each child id."""
    return {
        "id": "W1",
        "title": title,
        "ids": {"doi": title},
        "biblio": {"volume": title},
        "primary_location": {"source": {"id": "kept"}},
        "locations": [
            {"source": {"id": child_id}, "is_oa": True} for child_id in child_ids
        ],
        "mesh": [{"descriptor_ui": child_id} for child_id in child_ids],
        "concepts": [{"id": child_id} for child_id in child_ids],
        "funders": [{"id": child_id} for child_id in child_ids],
        "related_works": list(child_ids),
    }


def author(*year_counts):
    return {
        "id": f"{PREFIX}A1",
        "counts_by_year": [
            {"year": year, "works_count": count} for year, count in year_counts
        ],
    }


OLD_FILES = {
    snapshot_path("works", 1): [work("old", "kept", "dropped") | {"cited_by_count": 9}],
    snapshot_path("works", 1, part=1): [{"id": "kept"}, {"id": "dropped"}],
    snapshot_path("authors", 1): [author((2019, 5), (2020, 5))],
}
NEW_FILES = {
    snapshot_path("works", 2): [work("new", "kept")],
    snapshot_path("authors", 2): [author((2020, 9), (2020, 2))],
}


def get_mesh_descriptor_ids(spark, folder):
    return [
        descriptor_id
        for (descriptor_id,) in rows_of(
            subjects.mesh_major_topics(spark, folder), "descriptor_ui"
        )
    ]


def test_queries_use_latest_records_after_default_conversion(
    spark, tmp_path, configure
):
    (tmp_path / "requests.csv").write_text(
        "request_id,kind,wanted\n1,doi,old\n2,doi,NEW\n3,author,A1\n"
    )
    configure(settings.REQUESTS_FILE.key, tmp_path / "requests.csv")
    tables = [
        *tables_of(
            "works", "authors", "concepts", "institutions", "publishers", "sources"
        ),
        "works_funders",
    ]
    folder = convert(
        spark,
        write_snapshot(tmp_path / "snapshot", OLD_FILES | NEW_FILES),
        str(tmp_path / "t"),
        tables=tables,
    ).root

    def run_query(query, *columns):
        return rows_of(query(spark, folder), *columns)

    assert run_query(
        publications.open_access_locations, "title", "location_count", "oa_source_ids"
    )[2:] == [("new", 1, ["kept"])]
    assert run_query(publications.journal_issues, "volume", "work_count") == [
        ("new", 1)
    ]
    assert run_query(publications.related_work_recommendations, "related_work_id") == [
        ("kept",)
    ]
    assert run_query(publications.funder_output, "funder_id", "citations") == [
        ("kept", 0)
    ]
    assert run_query(subjects.concept_distribution, "concept_id", "direct_works") == [
        ("kept", 1)
    ]
    assert run_query(lookups.doi_pmid_lookup, "request_id", "title") == [
        (1, None),
        (2, "new"),
    ]
    assert run_query(lookups.entity_year_series, "year", "works_count") == [(2020, 2)]
    assert get_mesh_descriptor_ids(spark, folder) == ["kept"]


@pytest.mark.parametrize("keep", ["first", "latest"])
def test_query_reads_newer_of_archive_and_tables(spark, tmp_path, keep):
    mirror = Mirror(spark, write_snapshot(tmp_path / "snapshot", OLD_FILES))
    warehouse = convert(
        spark,
        mirror,
        str(tmp_path / "tables"),
        tables=["works", "works_mesh"],
        keep=keep,
    )
    archive_mirror(mirror, warehouse)
    write_snapshot(tmp_path / "snapshot", NEW_FILES)
    refresh(mirror, warehouse)
    assert get_mesh_descriptor_ids(spark, warehouse.root) == ["kept"]

    write_snapshot(
        tmp_path / "snapshot", {snapshot_path("works", 3): [work("newer", "archived")]}
    )
    archive_mirror(mirror, warehouse)
    assert get_mesh_descriptor_ids(spark, warehouse.root) == ["archived"]

    lines = to_archive_rows({snapshot_path("works", 4): [work("newest", "merged")]})
    upsert(
        Warehouse(spark, warehouse.root),
        create_local_df(spark, lines, LINE_SCHEMA),
        "works",
    )
    assert get_mesh_descriptor_ids(spark, warehouse.root) == ["merged"]


def test_rejects_tables_with_ambiguous_record_versions(spark, tmp_path):
    def write_tables(record_count):
        tables = {
            "works": [("W1",)] * record_count,
            "works_mesh": [("W1", "a"), ("W1", "b")],
        }
        return write_folder(tmp_path / str(record_count), archived=False, **tables)

    assert get_mesh_descriptor_ids(spark, write_tables(1)) == ["a", "b"]
    with pytest.raises(ValueError, match="2 records of W1"):
        get_mesh_descriptor_ids(spark, write_tables(2))
