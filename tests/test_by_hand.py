"""Check queries against hand-computed results on a small synthetic catalog."""

from __future__ import annotations

import duckdb
import pytest

from citeloom.analytics import (
    audits,
    citations,
    derived,
    impact,
    institutions,
    lookups,
    publications,
    subjects,
)
from citeloom.sources.literals import create_local_df
from tests.support import PREFIX, to_archive_rows, rows_of, snapshot_path, write_folder

W1, W2, W3, W4, W9, A1, A2, A3, I1, I2, I3 = (
    PREFIX + name for name in "W1 W2 W3 W4 W9 A1 A2 A3 I1 I2 I3".split()
)
JANUARY_1 = snapshot_path("works", 1)
JANUARY_5 = snapshot_path("works", 5)


def make_work_row(work_id, doi, title, year, cited_by_count, retracted=False):
    return work_id, doi, title, None, year, None, None, cited_by_count, retracted


def topic(topic_id, field_id, field_name):
    return {
        "id": topic_id,
        "display_name": topic_id.lower(),
        "field": {"id": field_id, "display_name": field_name},
    }


def heading(descriptor, name, qualifier, is_major):
    return {
        "descriptor_ui": descriptor,
        "descriptor_name": name,
        "qualifier_ui": qualifier,
        "is_major_topic": is_major,
    }


SNAPSHOT = {
    JANUARY_1: [
        {
            "id": W1,
            "title": "Old",
            "ids": {"doi": "10.1/old"},
            "mesh": [heading("D9", "Gone", None, True)],
        },
        "",
        '{"id": "cut',
        {"title": "no id"},
    ],
    JANUARY_5: [
        {
            "id": W1,
            "title": "New",
            "updated_date": "2025-01-04T23:00",
            "cited_by_count": 3.7,
            "ids": {"doi": "https://doi.example/10.1/AB", "pmid": "7"},
            "concepts": [{"id": "C1"}, {"id": "C2"}, {"id": ""}],
            "mesh": [
                heading("D1", "b", "Q1", False),
                heading("D1", "a", "Q2", True),
                heading("", "none", "Q1", True),
            ],
            "funders": [{"id": "F1", "display_name": "Fund"}, {"id": "F1"}],
            "open_access": {"is_oa": True},
        },
        {
            "id": W2,
            "doi": "10.1/top-level",
            "updated_date": "2025-01-05",
            "cited_by_count": "x",
            "ids": {"doi": "10.1/ab"},
            "concepts": [{"id": "C2"}],
            "mesh": [heading("D1", None, "", False), heading("D2", None, None, None)],
            "funders": [{"id": "F1"}, {"id": "F2"}],
            "authorships": [
                {"author": {"identifier": A1}},
                {"author": {"identifier": A2}},
            ],
        },
    ],
}
CATALOG = {
    snapshot_path("institutions"): [
        {"id": I1, "display_name": "North", "country_code": "NO"},
        {"id": I2, "display_name": "South", "country_code": "ZA"},
        {"id": I1, "display_name": "Later", "country_code": "ZA"},
    ],
    snapshot_path("topics"): [
        topic("T1", "F1", "Zoology"),
        topic("T2", "F1", "Animals"),
        topic("T3", "F2", None),
    ],
    snapshot_path("concepts"): [
        {"id": "C1", "display_name": "Parent", "level": 1, "ancestors": [{"id": "C0"}]},
        {
            "id": "C2",
            "display_name": "Child",
            "level": "2",
            "ancestors": [{"id": "C1"}],
        },
    ],
}
TABLES = {
    "works": [
        make_work_row(W1, "https://doi.example/10.1/A", "One", 2020, 6, retracted=True),
        make_work_row(W1, "10.1/twice", "One, less cited", 1999, 1),
        make_work_row(W1, "10.1/twice", "One, less cited", 1999, 1),
        make_work_row(W2, "10.1/a", "Two", 2020, 2),
        make_work_row(W3, " 10.1/a", "Three", 2021, 0),
        make_work_row(W4, "", "Four", None, None),
    ],
    "authors": [
        (A1, None, "Ada, before", "null", 1, None, I2, None, "2023"),
        (A1, "0001", "Ada", '["A.", null]', 2, None, I1, None, "2024"),
        (A2, None, "Bo", "null", None, None, I3, None, None),
    ],
    "works_authorships": [
        (W1, "first", A1, I1),
        (W1, "middle", A1, I3),
        (W1, "last", A2, I2),
        (W1, "last", A2, I2),
        (W2, "First", A2, I1),
        (W3, "last", A1, I2),
        (W4, None, A2, None),
        (W9, None, A3, ""),
    ],
    "works_referenced_works": [
        (W3, W1),
        (W3, W1),
        (W3, W2),
        (W2, W1),
        (W1, W1),
        (W4, W2),
        (W9, W3),
    ],
    "works_topics": [
        (W1, "T1", 0.9),
        (W1, "T2", 0.5),
        (W2, "T3", 0.5),
        (W2, "T2", 0.5),
        (W3, "T3", 0.1),
    ]
    + [(W3, "T1", None), (W4, "unknown", 0.9), (W4, "T1", 0.1)],
    "works_primary_locations": [(W1, "S1"), (W2, "S1"), (W2, "S0"), (W4, "S1")],
    "works_open_access": [(W1, False), (W1, True), (W2, None)],
    "works_funders": [
        (W3, "F1", "Same"),
        (W3, "F1", "Z"),
        (W3, "F2", "Same"),
        (W3, "F3", ""),
        (W3, "", "No id"),
    ],
    "lookup_requests": [
        (1, "work", "W1"),
        (2, "work", W1),
        (3, "work", " W3"),
        (4, "author", "A1"),
        (5, "author", A2),
    ]
    + [
        (6, "author", ""),
        (7, "author", "a1"),
        (8, "doi", "HTTPS://DOI.EXAMPLE/10.1/Ab"),
        (9, "doi", "10.1/old"),
    ]
    + [
        (10, "doi", "10.1/top-level"),
        (11, "pmid", "https://pmid.example/7"),
        (12, "doi", "7"),
    ],
    "snapshot_lines": to_archive_rows(SNAPSHOT),
    "catalog_lines": to_archive_rows(CATALOG),
}

EXPECTED_RESULTS = {
    audits.works_sharing_doi: [("10.1/a", W1, 2, W1), ("10.1/a", W2, 2, W1)],
    audits.audit_snapshot_files: [
        (snapshot_path("concepts"), "concepts", 2, 0, 0, 0, 2, 0, 0),
        (snapshot_path("institutions"), "institutions", 3, 0, 0, 0, 3, 1, 0),
        (snapshot_path("topics"), "topics", 3, 0, 0, 0, 3, 0, 0),
        (JANUARY_1, "works", 4, 1, 1, 1, 1, 0, 0),
        (JANUARY_5, "works", 2, 0, 0, 0, 2, 1, 1),
    ],
    audits.audit_dangling_ids: [
        ("authors.last_known_institution", 3, 0, 1, 1, 1),
        ("works_authorships.author_id", 8, 0, 1, 1, 3),
        ("works_authorships.institution_id", 8, 1, 2, 2, 2),
        ("works_authorships.work_id", 8, 0, 1, 1, 4),
        ("works_primary_locations.source_id", 4, 0, 4, 2, 0),
        ("works_referenced_works.referenced_work_id", 7, 0, 0, 0, 4),
        ("works_referenced_works.work_id", 7, 0, 1, 1, 1),
        ("works_topics.topic_id", 8, 0, 1, 1, 0),
    ],
    citations.citation_neighborhood: [
        (W1, "cited"),
        (W1, "citing"),
        (W2, "citing"),
        (W3, "citing"),
    ],
    citations.retracted_citations: [(W2, 1, 1, 1.0), (W3, 1, 2, 0.5)],
    lookups.author_lookup: [
        (4, A1, True, "Ada", "0001", 2, ["A.", None], I1, "North", "NO"),
        (5, A2, True, "Bo", None, None, None, I3, None, None),
        (6, None, False, *[None] * 7),
        (7, f"{PREFIX}a1", False, *[None] * 7),
    ],
    lookups.doi_pmid_lookup: [
        (8, "doi", W1, "New", 2),
        (8, "doi", W2, None, 2),
        (9, "doi", None, None, 0),
        (10, "doi", None, None, 0),
        (11, "pmid", W1, "New", 1),
        (12, "doi", None, None, 0),
    ],
    lookups.author_works: [
        (A1, W1, "One", 2020, 6, True, [I1, I3], 2),
        (A1, W3, "Three", 2021, 0, False, [I2], 1),
        (A2, W1, "One", 2020, 6, False, [I2], 2),
        (A2, W2, "Two", 2020, 2, False, [I1], 1),
        (A2, W4, "Four", None, None, False, [], 1),
    ],
    subjects.topic_distribution: [
        ("field", "F1", "Animals", 4, 1.0),
        ("field", "F2", None, 2, 0.5),
        ("topic", "T1", "t1", 3, 0.75),
        ("topic", "T2", "t2", 2, 0.5),
        ("topic", "T3", "t3", 2, 0.5),
        ("topic", "unknown", None, 1, 0.25),
    ],
    subjects.concept_distribution: [
        ("C0", None, None, 0, 1),
        ("C1", "Parent", 1, 1, 2),
        ("C2", "Child", 2, 2, 2),
    ],
    subjects.mesh_major_topics: [("D1", "a", 2, 1, 2), ("D2", None, 1, 0, 0)],
    subjects.field_citation_flows: [
        (None, "F1", 1, 0.5),
        (None, "F2", 1, 0.5),
        ("F1", "F1", 2, 1),
        ("F2", "F1", 2, 1),
    ],
    impact.author_h_index: [(A1, 2, 3, 1, 1), (A2, 3, 4, 2, 2), (A3, 1, 0, 0, 0)],
    impact.source_two_year_citedness: [
        ("S1", 2021, 2, 2, 1.0),
        ("S1", 2022, 2, 0, 0.0),
    ],
    impact.field_normalized_citations: [
        (W1, "F1", 2020, 6, 2, 1.5, 0.5),
        (W2, "F1", 2020, 2, 2, 0.5, 0.0),
        (W3, "F2", 2021, 0, 1, None, 0.0),
    ],
    institutions.institution_collaboration: [
        (I1, I2, 1, "North", "South", "NO", "ZA", True),
        (I1, I3, 1, "North", None, "NO", None, None),
        (I2, I3, 1, "South", None, "ZA", None, None),
    ],
    institutions.institution_year_output: [
        (I1, 2020, 2, pytest.approx(4 / 3), 8, 1),
        (I2, 2020, 1, 1 / 3, 6, 1),
        (I2, 2021, 1, 1.0, 0, 0),
        (I3, 2020, 1, 1 / 3, 6, 1),
    ],
    institutions.country_collaboration: [
        ("NO", 2020, 2, 1, 0.5),
        ("ZA", 2020, 1, 1, 1.0),
        ("ZA", 2021, 1, 0, 0.0),
    ],
    institutions.author_mobility_flows: [
        (I1, I2, 2021, 1, 0.5, "NO", "ZA"),
        (I3, I2, 2021, 1, 0.5, None, "ZA"),
    ],
    publications.funder_output: [("F1", "Fund", 2, 3, 0.5), ("F2", None, 1, 0, 0.0)],
    derived.merge_duplicate_works: [
        (W1, W1, 2, 2),
        (W2, W1, 2, 2),
        (W3, W3, 1, 1),
        (W4, W4, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("by hand"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, folder, query):
    assert rows_of(query(spark, folder)) == EXPECTED_RESULTS[query]


def test_coercion_audit_counts_missing_accepted_and_rejected_values(spark, folder):
    counts = {
        row[:2]: row[2:] for row in rows_of(audits.audit_value_coercion(spark, folder))
    }
    assert len(counts) == 20 and counts["sources", "is_oa"] == (0, 0, 0, 0)
    assert counts["works", "cited_by_count"] == (1, 1, 1, 3) and counts[
        "concepts", "level"
    ] == (0, 2, 0, 3)
    assert counts["institutions", "works_count"] == (2, 0, 0, 0)


def test_schema_drift_audit_detects_renamed_nested_key(spark, folder):
    key_stats = {
        row[1]: row[2:5]
        for row in rows_of(audits.audit_schema_drift(spark, folder))
        if row[0] == "works"
    }
    assert key_stats["authorships.author.identifier"] == (False, 1, 1) and key_stats[
        "authorships.author.id"
    ] == (True, 0, 0)
    assert key_stats["ids.doi"] == (True, 3, 2) and key_stats["updated_date"] == (
        False,
        2,
        1,
    )


def test_explicit_works_override_lookup_requests_and_funders_are_deduplicated(
    spark, folder
):
    report_df = citations.citation_report_with_funders(spark, folder, works=["W2"])
    assert rows_of(report_df, "id", "is_citing", "funders") == [
        (W1, False, []),
        (W3, True, ["F3", "Same", "Same"]),
        (W4, True, []),
    ]
    works_df = create_local_df(spark, [(W9,), (None,)], "work string")
    assert rows_of(citations.citation_neighborhood(spark, folder, works_df)) == [
        (W3, "cited")
    ]


def test_extract_subcorpus_overwrites_previous_output(spark, folder, tmp_path):
    def read_ids(table):
        return sorted(
            row[0]
            for row in duckdb.sql(
                f"FROM '{tmp_path}/{table}.parquet/*.parquet'"
            ).fetchall()
        )

    derived.extract_subcorpus(spark, folder, str(tmp_path), institutions=["I3"])
    assert (read_ids("works"), read_ids("authors"), read_ids("works_topics")) == (
        [W1] * 3,
        [A1, A1, A2],
        [W1] * 2,
    )
    derived.extract_subcorpus(spark, folder, str(tmp_path), authors=["A3"])
    assert (read_ids("works"), read_ids("authors"), read_ids("works_authorships")) == (
        [W3],
        [],
        [W9],
    )
    with pytest.raises(ValueError, match="derived from"):
        derived.extract_subcorpus(spark, folder, folder)
