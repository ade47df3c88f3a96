"""Graph algorithms implemented as iterative joins. Intermediate results that later steps use are materialized."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from heapq import heappop, heappush
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from citeloom.operators.joins import SkewJoin, rows_matching, skew_join
from citeloom.operators.sizing import materialize_for_reuse
from citeloom.sources.files import ManagedFolder
from citeloom.sources.scratch import (
    save,
    save_with_count,
    save_with_metrics,
    scratch_folder,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of PageRank iterations per job. Iterations in the same job reuse one shuffle of the links.
ITERATIONS_PER_JOB = 5

# Number of jobs after which the shortest-path search prunes the rows of settled members.
JOBS_PER_PRUNING = 4

# Maximum number of rows that a task searches locally at a time.
SEARCH_BLOCK_ROWS = 250_000


def encode_edges(edges: DataFrame, nodes: DataFrame, bulky: bool = False) -> DataFrame:
    """Replace both endpoints of materialized edges (source, target) with their numeric ``code`` from ``nodes``.

    If ``bulky`` is set, the ``nodes`` lookup (node, code) is never broadcast.
    """
    encoded = edges
    for endpoint in ("source", "target"):
        codes = nodes.selectExpr(f"node AS {endpoint}", "code")
        encoded = (
            SkewJoin(edges, endpoint)
            .join(encoded, codes, bulky=bulky)
            .withColumn(endpoint, col("code"))
            .drop("code")
        )
    return encoded.select(*edges.columns)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank (node, score) over the edges (source, target) with exactly ``iterations`` iterations.

    Duplicate edges count once, self-loops only add their node to the graph, and the score of dangling
    nodes is redistributed over all nodes.

    Each iteration propagates scores along the links and then adds the same constant to every node.
    The result is therefore a power series whose term k is a unit score per node propagated k times.
    The terms need no global aggregation between iterations and no join to the node list, and they
    quickly become sparse in a graph with few cycles. Their weights are derived from their totals.
    """
    spark = edges.sparkSession
    with scratch_folder(spark, "pagerank") as folder:
        distinct_edges = save(edges.toDF("source", "target").distinct(), folder)
        endpoints = distinct_edges.selectExpr(
            "stack(2, source, source != target, target, false) AS (node, leaves)"
        )
        out_degrees = endpoints.groupBy("node").agg(count_if("leaves").alias("degree"))
        nodes, node_count = save_with_count(
            out_degrees.withColumn("code", monotonically_increasing_id()), folder
        )
        transition_weights = nodes.filter("degree > 0").selectExpr(
            "node AS source", f"{damping}D / degree AS share"
        )
        weighted_edges = skew_join(
            distinct_edges.filter("source != target"), transition_weights, "source"
        )
        # Filter explicitly: the next join would infer this for only one use of a term, computing the term twice.
        links = save(encode_edges(weighted_edges, nodes), folder).filter(
            "target IS NOT NULL"
        )
        by_source = SkewJoin(links, "source")

        terms = [nodes.selectExpr("0 AS step", "code", "1D AS mass")]
        for start_step in range(0, iterations, ITERATIONS_PER_JOB):
            batch = [terms[-1].filter(col("step") == start_step)]
            for step in range(
                start_step + 1, min(start_step + ITERATIONS_PER_JOB, iterations) + 1
            ):
                contributions = by_source.join(
                    links, batch[-1].selectExpr("code AS source", "mass")
                )
                incoming = contributions.groupBy(col("target").alias("code")).agg(
                    expr("sum(mass * share) AS mass")
                )
                batch.append(incoming.selectExpr(f"{step} AS step", "code", "mass"))
            terms.append(save(reduce(DataFrame.union, batch[1:]), folder))

        all_terms = reduce(DataFrame.union, terms)
        totals = dict(all_terms.groupBy("step").sum("mass").collect())
        weights = lit(_power_series_weights(totals, iterations, node_count))
        scores = all_terms.groupBy("code").agg(
            F.sum(col("mass") * weights[col("step")]).alias("score")
        )
        return save(nodes.join(scores, "code").select("node", "score"))


def _power_series_weights(
    totals: dict[int, float], iterations: int, node_count: int
) -> list[float]:
    """Compute the term weights. Each iteration shifts them by one and prepends a weight that makes scores sum to 1."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * totals.get(step, 0.0)
            for step, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1.0 - propagated_mass) / max(node_count, 1))
    return weights


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with its connected component, returning (node, component).

    Each pass contracts every node into a nearby node with a low hash and drops the resulting self-loops.
    A pass is expected to remove a constant fraction of the nodes regardless of topology, so even long
    chains need only a logarithmic number of passes. Nodes with only a self-loop are omitted.
    """
    with scratch_folder(edges.sparkSession, "components") as folder:
        merges = []
        remaining, edge_count = save_with_count(
            _normalize_edges(edges.toDF("source", "target")), folder
        )
        while edge_count:
            merges.append(
                save(_find_merge_targets(remaining, len(merges), folder), folder)
            )
            remaining, edge_count = save_with_count(
                _normalize_edges(encode_edges(remaining, merges[-1])), folder
            )

        labels = remaining.toDF("node", "component")
        for merge in reversed(merges):
            joined = skew_join(
                merge, labels.toDF("code", "component"), "code", how="left"
            )
            labels = joined.selectExpr("node", "coalesce(component, code) AS component")
        return save(labels)


def _find_merge_targets(
    edges: DataFrame, seed: int, folder: ManagedFolder
) -> DataFrame:
    """Find each node's merge target (``code``) by stepping twice to the min-hash neighbour, counting the node itself."""
    hash_exprs = ", ".join(
        f"struct(xxhash64({column}, {seed}) AS draw, {column} AS node)"
        for column in ("source", "target")
    )
    endpoints = edges.selectExpr(
        "explode(array(source, target)) AS node", f"least({hash_exprs}) AS drawn"
    )
    min_neighbours = materialize_for_reuse(
        endpoints.groupBy("node").agg(expr("min(drawn).node AS via")), folder
    )
    return skew_join(min_neighbours, min_neighbours.toDF("via", "code"), "via").select(
        "node", "code"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return ordered.filter("source != target").distinct()


def distances_through_groups(memberships: DataFrame, start: str) -> DataFrame:
    """Find shortest paths from ``start`` over materialized rows (group, member), where co-members are one hop apart.

    Returns member, distance and ``via`` (the smallest predecessor on a shortest path) for each reachable member.

    In each job, members whose distance improved propagate it to their groups, so groups are never expanded into
    pairs. Rows are range-partitioned by group across all cores, each task extends the candidate paths within its
    own rows, and the best path per member is kept. Each job therefore settles at least one level.
    """
    rows = memberships.toDF("group", "member")
    origin = rows.filter(col("member") == start).selectExpr(
        "member", "0 AS distance", "string(NULL) AS via"
    )
    visited = save(origin.distinct().withColumn("improved", lit(True)))
    row_count = rows.count()
    search = partial(_search_blocks, SEARCH_BLOCK_ROWS)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    while True:
        by_member = SkewJoin(rows, "member")
        by_group = SkewJoin(rows, "group")
        for _ in range(JOBS_PER_PRUNING):
            frontier_groups = by_member.join(rows, visited.filter("improved")).groupBy(
                "group"
            )
            group_paths = frontier_groups.agg(
                expr("min(struct(distance + 1 AS distance, member AS via)) AS offer")
            )
            seeded = by_group.join(
                rows, materialize_for_reuse(group_paths), "left"
            ).select("group", "member", "offer.*")
            # Unlike hashing, range partitioning lets a task follow paths through adjacent ids. Member splits huge groups.
            partitioned = seeded.repartitionByRange(
                max(cores, 1 + row_count // SEARCH_BLOCK_ROWS), "group", "member"
            )
            candidates = partitioned.mapInArrow(
                search, "member string, distance int, via string"
            )
            min_distance_expr = "min(if(improved, distance, NULL))"
            visited, metrics = save_with_metrics(
                _merge_shortest_paths(visited, candidates),
                None,
                nearest=min_distance_expr,
            )
            if metrics["nearest"] is None:
                return visited.drop("improved")
        settled = visited.filter(col("distance") < metrics["nearest"]).select("member")
        rows, row_count = save_with_count(by_member.join(rows, settled, "left_anti"))


def _merge_shortest_paths(visited: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep each member's best known or candidate path, and flag whether its distance ``improved``."""
    paths = visited.selectExpr(*candidates.columns, "distance AS known").union(
        candidates.selectExpr("*", "NULL")
    )
    best = paths.groupBy("member").agg(
        F.min(struct("distance", "via")).alias("path"), F.min("known").alias("known")
    )
    return best.selectExpr(
        "member", "path.*", "path.distance IS DISTINCT FROM known AS improved"
    )


def _search_blocks(
    block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run Dijkstra within each block of rows (group, member, distance, via), starting from groups that have a path."""
    rows = (row for batch in batches for row in zip(*map(np.asarray, batch.columns)))
    for block in batched(rows, block_rows):
        # Visiting groups in (distance, predecessor) order guarantees that the first path to a member is its best.
        queue = sorted(
            {
                (int(distance), via, group)
                for group, _, distance, via in block
                if via is not None
            }
        )
        groups_by_member = defaultdict(list)
        members_by_group = defaultdict(list)
        paths = {}
        for group, member, _, _ in block if queue else ():
            groups_by_member[member].append(group)
            members_by_group[group].append(member)
        while queue:
            distance, via, group = heappop(queue)
            for member in members_by_group.pop(group, ()):
                paths.setdefault(member, (distance, via))
                for next_group in groups_by_member.pop(member, ()):
                    if next_group in members_by_group:
                        heappush(queue, (distance + 1, member, next_group))
        if paths:
            distances, predecessors = zip(*paths.values())
            yield pa.record_batch(
                {
                    "member": list(paths),
                    "distance": pa.array(distances, pa.int32()),
                    "via": predecessors,
                }
            )


def hops_from(seeds: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Return (node, hops) within ``steps`` hops of the distinct ``seeds`` along materialized edges (source, target)."""
    if steps < 0:
        raise ValueError("steps must not be negative")
    visited = frontier = seeds.toDF("node").withColumn("hops", lit(0))
    for hops in range(1, steps + 1):
        out_edges = rows_matching(
            edges, edges.columns[0], frontier.select("node")
        ).toDF("source", "target")
        candidates = visited.union(out_edges.selectExpr("target", str(hops)))
        min_hops = candidates.groupBy("node").agg(F.min("hops").alias("hops"))
        if hops == steps:
            return min_hops
        frontier, frontier_size = save_with_count(min_hops.filter(col("hops") == hops))
        if not frontier_size:
            break
        visited = visited.union(frontier)
    return visited


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve materialized rows (node, parent) to (node, root, depth) by pointer jumping.

    A node is a root if its parent is not listed as a node. Nodes on or below a cycle are omitted. Each pass
    doubles the jump distance, and if a pass resolves no new nodes, no later pass will.
    """
    parents = parents.toDF("node", "above")
    known_nodes = parents.selectExpr("node AS above", "true AS is_node")
    state = skew_join(parents, known_nodes, "above", how="left").selectExpr(
        "node",
        "if(is_node, above, node) AS above",
        "if(is_node, 1L, 0L) AS depth",
        "is_node IS NULL AS resolved",
    )
    prev_resolved_count = 0
    while True:
        state, resolved_count = save_with_count(state, where="resolved")
        if resolved_count == prev_resolved_count:
            return state.filter("resolved").selectExpr(
                "node", "above AS root", "int(depth) AS depth"
            )
        prev_resolved_count = resolved_count
        ancestors = state.selectExpr(
            "node AS above", "struct(above, depth, resolved) AS next"
        )
        state = skew_join(state, ancestors, "above").selectExpr(
            "node", "next.above", "depth + next.depth AS depth", "next.resolved"
        )
