"""Test that community detection is independent of partitioning and does not reshuffle edges on each sweep."""

from __future__ import annotations

import numpy as np
import pytest

from citeloom.functions.hashes import xxhash64
from citeloom.operators import communities
from citeloom.operators.communities import find_communities
from citeloom.sources.literals import create_local_df
from citeloom.sources.scratch import save
from tests.support import measure_disk_bytes, rows_of


def test_total_disk_usage_is_bounded_by_a_few_edge_shuffles(spark, as_if_large):
    endpoints_df = spark.range(60_000).selectExpr(
        "id % 2000 AS a", "pmod(hash(id), 2000) AS b", "id % 7 = 0 AS is_far"
    )
    edges_df = save(
        endpoints_df.selectExpr("a", "if(is_far, b, b - b % 20 + a % 20) AS b")
    )
    assert (
        0 < measure_disk_bytes(spark, lambda: find_communities(edges_df)) < 80 * 60_000
    )


def test_communities_are_independent_of_block_size_and_hub_selection(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    edges = [
        (int(a), int(b - b % 4 + a % 4)) for a, b in rng.integers(60, size=(200, 2))
    ]
    edges += [(hub, node) for hub in (100, 101) for node in range(hub % 2, 60, 2)] + [
        (100, 101),
        (200, None),
    ]
    edges_df = create_local_df(spark, edges, "a int, b int")
    expected = rows_of(find_communities(edges_df))
    assert len(expected) == 63
    monkeypatch.setattr(communities, "BLOCK_LINKS", 90)
    assert rows_of(find_communities(edges_df)) == expected


@pytest.mark.parametrize(
    "label", [None, "", "sweep 1", "sweep 12", "sweep 123", "a label of twenty-three"]
)
def test_numpy_xxhash64_matches_spark_sql(spark, label):
    numbers = [-(2**63), -1, 0, 1, 12_345_678_901, 2**63 - 1]
    hash_expr = "xxhash64(number)" if label is None else f"xxhash64(number, '{label}')"
    expected = rows_of(
        create_local_df(spark, zip(numbers), "number bigint").selectExpr(
            "number", hash_expr
        )
    )
    assert [*zip(numbers, xxhash64(np.array(numbers), label))] == expected
