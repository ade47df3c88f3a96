"""Validate results with no exact SQL equivalent against exact values, planted structure and held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from citeloom.analytics.citations import citation_communities
from citeloom.analytics.coauthorship import approx_author_reach
from citeloom.analytics.coauthorship_sql import EXACT_AUTHOR_REACH_SQL
from citeloom.analytics.impact import approx_citation_percentiles
from citeloom.analytics.impact_sql import CITATIONS_BY_YEAR_SQL
from citeloom.analytics.institutions import approx_institution_authors
from citeloom.analytics.institutions_sql import EXACT_INSTITUTION_AUTHORS_SQL
from citeloom.operators.naive_bayes import classify
from citeloom.sources.corpus_sql import statement
from citeloom.sources.literals import create_local_df
from tests.support import rows_of, run_sql, sample_folder, write_folder


@pytest.fixture(params=["sample", "odd rows as if large"])
def folder(request):
    if request.param == "sample":
        return sample_folder("sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_folder")


def index_by_first_column(table):
    return {
        key: values
        for key, *values in zip(*(column.to_pylist() for column in table.columns))
    }


@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        (approx_author_reach, EXACT_AUTHOR_REACH_SQL),
        (approx_institution_authors, EXACT_INSTITUTION_AUTHORS_SQL),
    ],
    ids=["reach", "institutions"],
)
def test_approx_distinct_counts_are_within_five_percent(
    spark, folder, query, exact_sql
):
    estimates = index_by_first_column(query(spark, folder).toArrow())
    exact = index_by_first_column(run_sql(exact_sql, folder))
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimates[key] == pytest.approx(counts, rel=0.05)


def test_approx_percentiles_are_within_one_rank(spark, folder):
    exact = index_by_first_column(run_sql(CITATIONS_BY_YEAR_SQL, folder))
    estimates = index_by_first_column(
        approx_citation_percentiles(spark, folder).toArrow()
    )
    assert estimates.keys() == exact.keys()
    for year, (values,) in exact.items():
        count, *percentiles = estimates[year]
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert any(
                value == estimate and abs(rank - quantile * count) <= 1
                for rank, value in enumerate(values, start=1)
            )


def test_overall_institution_counts_are_zero_without_authorships(spark, empty_folder):
    assert rows_of(approx_institution_authors(spark, empty_folder)) == [(None, 0, 0)]


def test_recovers_planted_communities_despite_hub_node(spark, tmp_path):
    rng = random.Random(0)
    groups = [[f"{letter}{i:02d}" for i in range(20)] for letter in "abcdef"]
    all_works = sum(groups, [])
    edges = [
        pair
        for group in groups
        for pair in combinations(group, 2)
        if rng.random() < 0.6
    ]
    edges += (
        [rng.sample(all_works, 2) for _ in range(40)]
        + [(work, "hub") for work in all_works]
        + [("loop", "loop")]
    )
    communities = defaultdict(list)
    for row in citation_communities(
        spark, write_folder(tmp_path, works_referenced_works=edges * 2)
    ).collect():
        communities[row.community_id, row.community_size].append(row.work_id)

    assert all(
        community_id in members and size == len(members)
        for (community_id, size), members in communities.items()
    )
    assert sorted(
        sorted(set(members) - {"hub"}) for members in communities.values()
    ) == [*groups, ["loop"]]


def test_isolated_nodes_do_not_stop_merging_in_large_component(spark, tmp_path):
    ring_edges = [(f"r{i}", f"r{(i + 1) % 400}") for i in range(400)]
    self_loops = [(f"i{i}", f"i{i}") for i in range(5000)]
    communities_df = citation_communities(
        spark, write_folder(tmp_path, works_referenced_works=ring_edges + self_loops)
    )
    # Modularity is highest when the ring is split into about 20 segments of 20 works.
    assert (
        10
        <= communities_df.filter("work_id LIKE 'r%'")
        .select("community_id")
        .distinct()
        .count()
        <= 40
    )
    assert communities_df.filter("community_size = 1").count() == 5000


def test_communities_are_independent_of_query_plan(spark, odd_folder, request):
    small_plan_rows = rows_of(citation_communities(spark, odd_folder))
    request.getfixturevalue("as_if_large")
    assert rows_of(citation_communities(spark, odd_folder)) == small_plan_rows


def test_communities_have_higher_modularity_than_catalog_fields(spark):
    folder = sample_folder("sf0.01")
    edges = {
        frozenset(row.values())
        for row in run_sql(statement("FROM proper_citations"), folder).to_pylist()
    }

    def compute_modularity(labels):
        volumes = Counter(labels.get(work, work) for edge in edges for work in edge)
        internal_edge_count = sum(
            labels.get(a, a) == labels.get(b, b) for a, b in edges
        )
        return internal_edge_count / len(edges) - sum(
            (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
        )

    field_by_work = {
        work: field
        for work, (field,) in index_by_first_column(
            run_sql(statement("FROM main_fields"), folder)
        ).items()
    }
    community_by_work = dict(
        rows_of(citation_communities(spark, folder), "work_id", "community_id")
    )
    assert compute_modularity(community_by_work) > compute_modularity(field_by_work)


def test_naive_bayes_matches_reference_formula(spark, either_size):
    rng = random.Random(0)
    documents = [
        (
            doc_id,
            rng.sample("abcdefghijkl", rng.randint(0, 5)),
            rng.choice(["x", "x", "y", "z", None]),
        )
        for doc_id in range(80)
    ] + [(80, ["unseen"], None)]
    word_counts = {
        label: Counter(
            w for _, words, doc_label in documents if doc_label == label for w in words
        )
        for label in "xyz"
    }
    vocabulary = set().union(*word_counts.values())

    def score(words, label):
        prior = sum(doc_label == label for _, _, doc_label in documents)
        likelihoods = [
            (word_counts[label][word] + 1)
            / (word_counts[label].total() + len(vocabulary))
            for word in vocabulary & set(words)
        ]
        return prior * math.prod(likelihoods)

    predictions_df = classify(
        create_local_df(spark, documents, "id int, words array<string>, label string"),
        smoothing=1,
    )
    assert rows_of(predictions_df) == [
        (doc_id, max("xyz", key=lambda y: score(words, y)))
        for doc_id, words, _ in documents
    ]


def test_naive_bayes_distinguishes_thousands_of_labels(spark):
    documents_df = spark.range(6_000).selectExpr(
        "id", "array(string(id % 3000))", "if(id < 3000, string(id), NULL)"
    )
    assert rows_of(classify(documents_df)) == [
        (doc_id, str(doc_id % 3000)) for doc_id in range(6_000)
    ]


def test_naive_bayes_can_predict_majority_class_without_matching_words(spark):
    documents = [(doc_id, [], "common") for doc_id in range(50)] + [
        (50, ["a", "b"], "rare"),
        (51, ["a"], None),
    ]
    predictions_df = classify(
        create_local_df(spark, documents, "id int, words array<string>, label string")
    )
    assert rows_of(predictions_df.filter("id = 51")) == [(51, "common")]
