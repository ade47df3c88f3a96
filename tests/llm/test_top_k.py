from __future__ import annotations

import math
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from citeloom.llm.queries import nearest_vectors
from citeloom.llm.top_k import BlockIndex, TopK, quantize
from citeloom.sources.literals import create_local_df
from tests.llm.texts import read_sample_rows
from tests.support import rows_of, sample_folder


def brute_force_top_k(vectors, query_stride, k):
    results = []
    for query_id, query in sorted(vectors.items()):
        if query_id % query_stride == 0:
            scores = {
                vec_id: sum(map(mul, query, vector))
                for vec_id, vector in vectors.items()
            }
            candidates = [
                (-score, vec_id)
                for vec_id, score in scores.items()
                if vec_id != query_id
            ]
            results += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
            ]
    return results


def search(spark, rows, query_stride, **options):
    vectors_df = create_local_df(
        spark, rows, "vec_id long, impacts array<long>"
    ).withColumns(
        {name: lit("clash") for name in ("group", "segment", "score", "rank")}
    )
    return rows_of(
        TopK(**options).search(
            vectors_df.filter(f"vec_id % {query_stride} = 0"), vectors_df
        )
    )


@pytest.mark.parametrize("peak", [1, 128, 2**29])
def test_matches_brute_force_with_ties_negative_values_and_variable_lengths(
    spark, peak
):
    rng = np.random.default_rng(peak)
    vectors = {
        i - 100: rng.integers(-peak, peak + 1, i % 7).tolist() for i in range(500)
    }
    edge_case_rows = [(None, [peak]), (1_000, None), (3, vectors[3]), (3, [])]
    actual = search(
        spark,
        [*vectors.items(), *edge_case_rows],
        10,
        k=5,
        block_rows=4,
        segment_rows=150,
        group_rows=20,
    )
    assert actual == brute_force_top_k(vectors, 10, 5)


def test_handles_fewer_than_k_candidates(spark):
    assert search(spark, [(0, [1]), (1, [-2])], 2, k=5) == [(0, 1, 1, -2)]
    assert search(spark, [(0, [3])], 2, k=5, skip_own_id=False) == [(0, 1, 0, 9)]
    assert search(spark, [(0, [1])], 2, k=5) == search(spark, [], 2, k=5) == []


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    impacts = np.repeat(rng.integers(-100, 100, (64, 32)), 64, axis=0) + rng.integers(
        -5, 6, (4_096, 32)
    )
    index = BlockIndex(np.arange(4_096), impacts, 16)
    queries = impacts[::100]
    _, scores = index.search(queries, 5, None)
    assert (
        scores == -np.sort(-queries @ impacts.T)[:, :5]
    ).all() and index.blocks_scored < 0.05 * 256 * len(queries)


def test_quantize_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 0.0],
        [-math.inf],
        [1e30],
    ]
    embeddings_df = create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    result = rows_of(embeddings_df.select("vec_id", quantize(col("embedding"), 256)))
    assert [impacts for _, impacts in result] == [[128, -1], []] + [None] * 6


def test_nearest_vectors_matches_brute_force_on_sample_data(spark):
    embeddings = read_sample_rows("embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: [math.floor(256 * component) for component in vector]
        for vec_id, vector in embeddings
    }
    assert rows_of(
        nearest_vectors(spark, sample_folder("sf0.01"))
    ) == brute_force_top_k(vectors, 50, 5)


@pytest.mark.parametrize("peak", [2**11 - 1, 2**12, 2**25 - 1, 2**27])
def test_scores_are_exact_around_float_precision_limits(peak):
    impacts = peak - np.random.default_rng(peak).integers(0, 9, (300, 4))
    ids, scores = BlockIndex(np.arange(300), impacts, 8).search(impacts[:20], 5, None)
    dot_products = impacts[:20] @ impacts.T
    expected_ids = np.argsort(-dot_products, kind="stable")[:, :5]
    assert (ids == expected_ids).all() and (
        scores == np.take_along_axis(dot_products, expected_ids, 1)
    ).all()


def test_breaks_ties_by_smallest_id():
    identical_vectors = np.ones((3_001, 3), np.int64)
    ids, _ = BlockIndex(np.arange(3_001)[::-1], identical_vectors, 16).search(
        identical_vectors[:2], 3, np.array([1, 50])
    )
    assert ids.tolist() == [[0, 2, 3], [0, 1, 2]]
