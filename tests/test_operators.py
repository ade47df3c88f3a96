"""Test the distributed operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest

from citeloom.operators import graphs, joins, pairs
from citeloom.operators.graphs import (
    connected_components,
    distances_through_groups,
    hops_from,
    page_rank,
    resolve_roots,
)
from citeloom.operators.joins import join_many_to_many, rows_matching, skew_join
from citeloom.operators.ordering import with_row_number, order_summary, running_total
from citeloom.operators.pairs import overlapping_sets, pairs_within
from citeloom.sources.literals import create_local_df
from citeloom.sources.scratch import save
from tests.support import measure_disk_bytes, get_executed_plan, rows_of


def create_edges_df(spark, edges, sql_type="int"):
    return create_local_df(spark, edges, f"source {sql_type}, target {sql_type}")


def max_partition_fraction(df):
    counts = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, as_if_large, how):
    skewed_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id % 2 AS value"
    )
    lookup_df = spark.range(600).selectExpr(
        "nullif(id DIV 2, 0) AS key", "id AS detail"
    )
    assert rows_of(skew_join(skewed_df, lookup_df, "key", how=how)) == rows_of(
        skewed_df.join(lookup_df, "key", how)
    )


def test_skew_join_spreads_identical_hot_key_rows_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 16)
    skewed_df = spark.range(20_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS detail")
    assert max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.5
    assert max_partition_fraction(skew_join(skewed_df, lookup_df, "key")) < 0.2


def test_many_to_many_join_handles_skew_on_either_side(
    spark, as_if_large, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 16)
    monkeypatch.setattr(joins, "SLICE_ROWS", 20)
    left = (
        spark.range(3000)
        .selectExpr("if(id < 2000, -1, id) AS key", "id AS a")
        .union(spark.sql("SELECT -2, 0"))
    )
    right = (
        spark.range(3000)
        .selectExpr("if(id < 2000, -2, id) AS key", "id AS b")
        .union(spark.sql("SELECT -1, 0"))
    )
    joined = join_many_to_many(left, right, "key")
    assert rows_of(joined) == rows_of(left.join(right, "key"))
    assert max_partition_fraction(joined) < 0.2


@pytest.mark.parametrize("size", [0, 3, 30])
def test_rows_matching_pushes_down_short_key_lists_and_joins_long_ones(
    spark, as_if_large, monkeypatch, size
):
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", 5)
    keys_df = create_local_df(
        spark, zip([None, *range(size), *range(size)]), "wanted bigint"
    )
    matched_df = rows_matching(save(spark.range(100)), "id", keys_df)
    assert rows_of(matched_df) == list(zip(range(size)))
    assert ("In(id, " in get_executed_plan(matched_df)) == (size == 3)


def test_row_numbers_and_running_totals_continue_across_files(spark, as_if_large):
    df = spark.range(500).selectExpr("(id * 7) % 500 AS value")
    assert rows_of(with_row_number(df, df.value.desc())) == [
        (value, 500 - value) for value in range(500)
    ]
    assert rows_of(running_total(df, ["value"], "value")) == list(
        enumerate(accumulate(range(500)))
    )


def test_order_summary_detects_unsorted_rows_at_file_and_batch_boundaries(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    unsorted_df = save(
        spark.range(100, numPartitions=4).selectExpr("nullif(id % 5, 4) AS key")
    )
    assert tuple(order_summary(unsorted_df, ["key"]).first()) == (100, 0, None, 19)


def test_pairs_within_splits_large_groups_into_tiles(spark, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", 16)
    monkeypatch.setattr(pairs, "TILE_SIDE", 8)
    rows = [
        (size, member, size) for size in (1, 2, 8, 9, 150) for member in range(size)
    ]
    pairs_df = pairs_within(
        create_local_df(spark, rows, "team int, member int, n int"),
        "team",
        "member",
        "n",
        ["n"],
    )
    assert rows_of(pairs_df) == [
        (size, *pair)
        for size in (2, 8, 9, 150)
        for pair in combinations(range(size), 2)
    ]
    assert max_partition_fraction(pairs_df) < 0.2


@pytest.mark.parametrize("at_least", [1, 2, 4])
def test_overlapping_sets_matches_brute_force(spark, monkeypatch, at_least):
    monkeypatch.setattr(pairs, "TILE_SIDE", 8)
    rng = random.Random(at_least)
    sets = [
        {int(rng.paretovariate(0.5)) for _ in range(rng.randint(1, 16))}
        for _ in range(60)
    ]
    sets += [set(range(200)), sets[0], {1, 2, 3, 4}, {1, 2, 3, 4}]
    memberships = [
        (set_id, item) for set_id, items in enumerate(sets) for item in items
    ] * 2
    assert rows_of(overlapping_sets(create_edges_df(spark, memberships), at_least)) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= at_least
    ]


def test_items_common_to_all_sets_generate_no_candidate_pairs(spark, monkeypatch):
    candidate_counts = []

    def pairs_within_spy(*args):
        result = pairs_within(*args)
        candidate_counts.append(result.count())
        return result

    monkeypatch.setattr(pairs, "pairs_within", pairs_within_spy)
    memberships = spark.range(20_000).selectExpr(
        "id", "explode(array(-1, -2, id DIV 2))"
    )
    assert overlapping_sets(memberships, 3).count() == 10_000
    assert candidate_counts == [10_000]


def test_rejected_candidate_pairs_use_little_disk_space(spark, as_if_large):
    # Each set shares its rarer item with 199 others, and both its items with 9 of them.
    memberships = save(
        spark.range(20_000).selectExpr(
            "id", "explode(array(id % 100, -1 - id DIV 1000))"
        )
    )
    candidate_count = 20_000 * 199 // 2
    assert (
        0
        < measure_disk_bytes(spark, lambda: overlapping_sets(memberships, 2))
        < 6 * candidate_count
    )


def test_overlap_counts_are_independent_of_block_size(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_PAIRS", 500)
    rng = random.Random(0)
    sets = [set(rng.sample(range(30), rng.randint(2, 12))) for _ in range(70)] + [
        set(range(30))
    ]
    memberships = [
        (set_id, item) for set_id, items in enumerate(sets) for item in items
    ] + [(70, 29)] * 100
    assert rows_of(
        overlapping_sets(create_edges_df(spark, memberships), 3), "a", "b", "shared"
    ) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= 3
    ]


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_reference_power_iteration(spark, iterations):
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (1, 4), (5, 4), (4, 4), (6, 6), (7, 1)]
    adjacency = {node: {b for a, b in edges if a == node != b} for node in range(1, 8)}
    scores = dict.fromkeys(adjacency, 1 / 7)
    for _ in range(iterations):
        contributions = Counter()
        for node, score in scores.items():
            targets = adjacency[node] or adjacency
            contributions.update(dict.fromkeys(targets, score / len(targets)))
        scores = {node: 0.2 / 7 + 0.8 * contributions[node] for node in adjacency}
    assert dict(
        page_rank(create_edges_df(spark, edges), iterations, 0.8).collect()
    ) == pytest.approx(scores)


def test_connected_components_of_long_chain_and_star(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, node) for node in range(1001, 1100)]
        + [(-1, -1)]
    )
    members = defaultdict(list)
    for node, component in rows_of(connected_components(create_edges_df(spark, edges))):
        members[component].append(node)
    assert sorted(members.values()) == [list(range(151)), list(range(1000, 1100))]


@pytest.mark.parametrize(
    ("jobs_per_pruning", "block_rows"), [(10, 1), (1, 3), (1, 100)]
)
def test_shortest_paths_break_ties_by_smallest_predecessor(
    spark, monkeypatch, jobs_per_pruning, block_rows
):
    monkeypatch.setattr(graphs, "JOBS_PER_PRUNING", jobs_per_pruning)
    monkeypatch.setattr(graphs, "SEARCH_BLOCK_ROWS", block_rows)
    groups = {"1": "sab", "2": "bc", "3": "ac", "4": "cd", "5": "de", "6": "xy"}
    memberships = create_edges_df(
        spark,
        [(group, member) for group in groups for member in groups[group]],
        "string",
    )
    expected = [
        ("a", 1, "s"),
        ("b", 1, "s"),
        ("c", 2, "a"),
        ("d", 3, "c"),
        ("e", 4, "d"),
        ("s", 0, None),
    ]
    assert rows_of(distances_through_groups(memberships, "s")) == expected
    assert rows_of(distances_through_groups(memberships, "absent")) == []


def test_graph_search_corrects_suboptimal_task_local_paths(spark, monkeypatch):
    monkeypatch.setattr(graphs, "SEARCH_BLOCK_ROWS", 110)
    monkeypatch.setattr(graphs, "JOBS_PER_PRUNING", 2)
    rng = random.Random(3)
    groups = [[str(member) for member in rng.sample(range(90), 2)] for _ in range(160)]
    expected, frontier = {groups[0][0]: (0, None)}, [groups[0][0]]
    while frontier:
        hops = [
            (dst, src)
            for src in sorted(frontier)[::-1]
            for group in groups
            if src in group
            for dst in group
        ]
        frontier = {
            dst: (expected[src][0] + 1, src) for dst, src in hops if dst not in expected
        }
        expected |= frontier
    memberships = create_edges_df(
        spark,
        [(str(i), member) for i, group in enumerate(groups) for member in group],
        "string",
    )
    distances_df = distances_through_groups(memberships, groups[0][0])
    assert rows_of(distances_df) == sorted(
        (member, *path) for member, path in expected.items()
    )


def test_small_graph_search_is_partitioned_across_all_cores(spark, monkeypatch):
    star = spark.range(0, 200, 1, 1).selectExpr(
        "string(id)", "explode(array('hub', string(id)))"
    )
    partition_sizes = []
    map_in_arrow = type(star).mapInArrow

    def map_in_arrow_spy(df, *args):
        partition_sizes.append(
            Counter(
                partition
                for (partition,) in df.selectExpr("spark_partition_id()").collect()
            )
        )
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(star), "mapInArrow", map_in_arrow_spy)
    assert (
        rows_of(distances_through_groups(star, "hub"), "distance")
        == [(0,)] + [(1,)] * 200
    )
    assert {len(sizes) for sizes in partition_sizes} == {
        spark.sparkContext.defaultParallelism
    }
    assert all(max(sizes.values()) < sizes.total() / 2 for sizes in partition_sizes)


def test_graph_search_has_no_depth_limit(spark):
    chain = spark.range(3000).selectExpr(
        "string(id)", "explode(array(string(id), string(id + 1)))"
    )
    assert rows_of(distances_through_groups(chain, "0"), "distance", "member") == [
        (n, str(n)) for n in range(3001)
    ]


@pytest.mark.parametrize("steps", [0, 2, 9])
def test_hops_from_stops_at_hop_limit_or_empty_frontier(spark, steps):
    cycle = create_edges_df(
        spark, [(node, (node + 1) % 4) for node in range(4)], "bigint"
    )
    assert rows_of(hops_from(spark.range(1), cycle, steps)) == [
        (node, node) for node in range(min(steps, 3) + 1)
    ]


def test_resolve_roots_handles_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(20)]
    parents = create_edges_df(
        spark, [*chain, (50, None), (60, 60), (61, 60), (70, 71), (71, 70), (72, 71)]
    )
    assert rows_of(resolve_roots(parents)) == [
        (node, 0, node) for node in range(20)
    ] + [(50, 50, 0)]
