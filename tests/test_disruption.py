"""Tests for the disruption index on synthetic citation graphs."""

from __future__ import annotations

import random

import pytest

from citeloom.analytics import disruption
from citeloom.analytics.disruption import disruption_index
from citeloom.analytics.disruption_sql import DISRUPTION_INDEX_SQL
from tests.support import assert_matches_sql, rows_of, write_folder


def write_citation_graph(folder, years, citations):
    works = [{"id": work, "publication_year": year} for work, year in years.items()]
    return write_folder(folder, works=works, works_referenced_works=citations)


@pytest.mark.parametrize("hubs", [0, 1, 63])
def test_all_citing_work_types_match_hand_computed_values(spark, tmp_path, hubs):
    years = {
        "focal": 2000,
        "alone": 2001,
        "both": 2005,
        "around": 2003,
        "peer": 2000,
        "late": 2006,
        "undated": None,
    }
    references_by_work = {
        "focal": ["old", "old", "unknown", "focal"],
        "alone": ["focal"],
        "both": ["focal", "old", "unknown"],
        "around": ["unknown"],
        "peer": ["focal", "old"],
        "late": ["old"],
        "undated": ["focal"],
        "no work": ["focal"],
    }
    citations = [
        (work, cited)
        for work, references in references_by_work.items()
        for cited in references
    ]
    folder = write_citation_graph(
        tmp_path, years | {"old": 1999, "last": 2**31 - 1}, citations
    )
    assert rows_of(disruption_index(spark, folder, hubs=hubs)) == [
        ("alone", 2001, 1, 0, 0, 1, 0.0),
        ("around", 2003, 1, 0, 0, 1, 0.0),
        ("both", 2005, 3, 0, 0, 1, 0.0),
        ("focal", 2000, 2, 1, 1, 1, 0.0),
        ("last", 2**31 - 1, 0, 0, 0, 0, None),
        ("late", 2006, 1, 0, 0, 0, None),
        ("old", 1999, 0, 2, 0, 0, None),
        ("peer", 2000, 2, 0, 0, 2, 0.0),
    ]


def test_shorter_window_excludes_later_citing_works(spark, tmp_path):
    citations = [("a", "old"), ("b", "a"), ("c", "a"), ("c", "old"), ("c", "b")]
    folder = write_citation_graph(tmp_path, {"a": 1, "b": 2, "c": 3}, citations)
    scores = rows_of(disruption_index(spark, folder, years=1), "work_id", "disruption")
    assert scores == [("a", 1.0), ("b", -1.0), ("c", None)]


def test_counts_citing_work_once_across_hub_and_non_hub_references(
    spark, as_if_large, tmp_path
):
    rng = random.Random(0)
    years = {f"W{i}": rng.randrange(10) for i in range(120)}
    citations = [
        (work, f"W{int(130 * rng.random() ** 3)}")
        for work in years
        for _ in range(rng.randrange(8))
    ]
    folder = write_citation_graph(tmp_path, years, citations)
    assert_matches_sql(
        disruption_index(spark, folder, hubs=5), DISRUPTION_INDEX_SQL, folder
    )


def test_references_cited_by_all_works_do_not_cause_join_explosion(
    spark, tmp_path, monkeypatch
):
    years = {f"W{i}": i % 2 for i in range(4_000)}
    folder = write_citation_graph(
        tmp_path, years, [(work, hub) for work in years for hub in "xyz"]
    )
    join_row_counts = []
    original_join = disruption.join_many_to_many

    def join_and_count(*args):
        joined_df = original_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(disruption, "join_many_to_many", join_and_count)
    result_df = (
        disruption_index(spark, folder)
        .select("publication_year", "citing_references_only")
        .distinct()
    )
    assert rows_of(result_df) == [(0, 2_000), (1, 0)] and sum(join_row_counts) == 3


@pytest.mark.parametrize("options", [{"years": 0}, {"hubs": -1}, {"hubs": 64}])
def test_rejects_invalid_options(spark, empty_folder, options):
    with pytest.raises(ValueError):
        disruption_index(spark, empty_folder, **options)
