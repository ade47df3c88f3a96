"""Community detection by modularity optimization, using the multi-level Louvain method with synchronous updates."""

from __future__ import annotations

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from citeloom.functions.hashes import xxhash64
from citeloom.operators.graphs import encode_edges
from citeloom.operators.joins import skew_join
from citeloom.operators.ordering import with_row_number
from citeloom.operators.packed import (
    PACKED,
    Blocks,
    Records,
    pack_rows,
    pair_keys,
    run_starts,
    sums_by,
    sums_by_pair,
)
from citeloom.operators.sizing import estimate_core_count
from citeloom.sources.files import ManagedFolder
from citeloom.sources.scratch import (
    eager_shuffle_cleanup,
    save,
    save_with_metrics,
    scratch_folder,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Percentage of nodes allowed to move per sweep. Moving all of them would make neighbours swap indefinitely.
MOVING_PERCENT = 75

# Number of sweeps in the convergence window. Simultaneous moves can cancel out within a single sweep.
JUDGED_SWEEPS = 2

# Approximate maximum number of links per block. Each block is processed by one task.
BLOCK_LINKS = 3_000_000

_LINKS = Records("links", node="i8", neighbour="i8", weight="i8")
_STATES = Records("states", node="i8", degree="i8", community="i8")
# A block's partial sum of a community's volume, and the total that is sent back to the block.
_SHARES = Records("shares", community="i8", block="i4", volume="i8")
_VOLUMES = Records("volumes", community="i8", volume="i8")
_PLACES = Records("places", node="i8", community="i8", volume="i8")
# Link weight from a hub to a community, as partial sums and then as totals.
_TALLIES = Records("tallies", node="i8", community="i8", weight="i8", is_own="i8")
_OFFERS = Records(
    "offers", node="i8", community="i8", weight="i8", is_own="i8", volume="i8"
)


def find_communities(edges: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Assign each node of an undirected graph to a numeric community id, returning (node, degree, community).

    At each level, repeated sweeps move nodes to the neighbouring community with the highest modularity
    gain. The communities are then contracted into the nodes of the next level. A final refinement pass
    over the original nodes corrects early merges. Both sweeps and levels stop once the gain falls below
    ``min_gain``. Modularity accounts for node degree, so a hub does not collapse the graph into one
    community. The result does not depend on partitioning.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    spark = edges.sparkSession
    edges_df = edges.toDF("source", "target")
    with scratch_folder(spark, "communities") as folder, eager_shuffle_cleanup(spark):
        # Treat an edge with one null endpoint as a self-loop.
        endpoints = edges_df.selectExpr(
            "explode(array(nvl(source, target), nvl(target, source))) AS node"
        )
        nodes = save(
            with_row_number(
                save(endpoints.distinct(), folder), "node"
            ).withColumnRenamed("position", "code"),
            folder,
        )
        blocks = Blocks(
            max(
                estimate_core_count(edges, effort=4),
                math.ceil(2 * edges.count() / BLOCK_LINKS),
            )
        )
        encoded_edges = encode_edges(
            edges_df.filter("source != target"), nodes, bulky=True
        )
        partitioned_edges = pack_rows(
            encoded_edges, partial(_partition_edges, blocks.count)
        )
        graph = save(
            blocks.apply(partial(_deduplicate_links, blocks.count), partitioned_edges),
            folder,
        )
        singleton_state = save(
            blocks.apply(_init_singleton_states, _SHARES.among(graph)), folder
        )
        graph, volume = (
            _LINKS.among(graph),
            _unpack_states(singleton_state).agg(F.sum("degree")).first()[0],
        )

        mover = _LocalMover(volume or 1, min_gain, blocks, folder)
        levels = _run_louvain_levels(graph, singleton_state, mover)
        state = levels.pop()
        for level in reversed(levels):
            parent_level = state.selectExpr("node AS community", "community AS merged")
            state = skew_join(level, parent_level, "community", how="left").selectExpr(
                "node", "degree", "coalesce(merged, community) AS community"
            )
        state = save(
            pack_rows(
                state,
                lambda node, *columns: _STATES.pack(
                    node % blocks.count, node, *columns
                ),
            ),
            folder,
        )
        state, _ = mover.move(graph, state, contract=False)
        assignments = nodes.join(
            _unpack_states(state).withColumnRenamed("node", "code"), "code", "left"
        )
        return save(
            assignments.selectExpr(
                "node", "nvl(degree, 0) AS degree", "nvl(community, code) AS community"
            )
        )


def _run_louvain_levels(
    graph: DataFrame, alone: DataFrame, mover: _LocalMover
) -> list[DataFrame]:
    """Return the community assignments of each level, starting from the singleton state ``alone``.

    A community with no links to other communities is final and is omitted from later levels.
    """
    levels, level = [], (graph, alone)
    while level:
        state, level = mover.move(*level, contract=True)
        levels.append(_unpack_states(state))
    return levels


class _LocalMover:
    """Runs the Louvain local moving phase on a graph with total degree ``volume``.

    Links are partitioned into blocks by node once per level. A sweep shuffles only the community assignments,
    sending one copy to each block that holds a neighbour of the node.
    """

    def __init__(
        self, volume: int, min_gain: float, blocks: Blocks, folder: ManagedFolder
    ):
        self.volume = volume
        self.min_gain = min_gain
        self._blocks = blocks
        self._folder = folder
        self._sweep = 0

    def move(
        self, graph: DataFrame, state: DataFrame, contract: bool
    ) -> tuple[DataFrame, tuple | None]:
        """Run sweeps from ``state`` and return the best packed state together with the next level.

        The next level is (contracted graph, initial state), or None if ``contract`` is false or the gain is too small.
        """
        blocks, folder = self._blocks, self._folder
        # Safe to collect: the threshold allows fewer than four hubs per block on average.
        hubs = sorted(
            _unpack_states(state)
            .filter(col("degree") > self.volume / (4 * blocks.count))
            .collect()
        )
        steps = _BlockTasks(
            blocks.count, self.volume, *np.array(hubs, np.int64).reshape(-1, 3).T[:2]
        )
        with blocks.cached(blocks.apply(steps.deal, graph)) as links:
            state, gain = self._sweeps(steps, links, state)
            if not contract or gain < self.min_gain:
                return state, None
            merged = save(
                blocks.apply_with(
                    steps.contract, links, self._places(steps, links, state)
                ),
                folder,
            )
        return state, (
            _LINKS.among(merged),
            save(blocks.apply(_init_merged_states, _VOLUMES.among(merged)), folder),
        )

    def _sweeps(
        self, steps: _BlockTasks, links: DataFrame, state: DataFrame
    ) -> tuple[DataFrame, float]:
        # Each sweep also computes metrics for its input state, using integers so that results are deterministic.
        metrics = {
            name: f"coalesce(sum({name}), 0)"
            for name in ("inside", "expected", "restless")
        }
        schema = f"{PACKED}, inside bigint, expected decimal(38, 0), restless bigint"
        best_state, best_scores = state, []
        while (
            len(best_scores) <= JUDGED_SWEEPS
            or best_scores[-1] - best_scores[-1 - JUDGED_SWEEPS] >= self.min_gain
        ):
            self._sweep += 1
            assignments = self._places(
                steps, links, state, is_reported=bool(best_scores)
            )
            next_state = self._blocks.apply_with(
                partial(steps.choose, self._sweep), links, assignments, schema
            )
            next_state, totals = save_with_metrics(next_state, self._folder, **metrics)
            modularity = (
                totals["inside"] - int(totals["expected"]) / self.volume
            ) / self.volume
            if not best_scores or modularity > best_scores[-1]:
                best_state = _STATES.among(state)
            best_scores.append(max([modularity, *best_scores[-1:]]))
            if not totals["restless"]:
                break
            state = next_state.drop(*metrics)
        return best_state, best_scores[-1] - best_scores[0]

    def _places(
        self,
        steps: _BlockTasks,
        links: DataFrame,
        state: DataFrame,
        is_reported: bool = False,
    ) -> DataFrame:
        """Route community assignments, volumes and hub candidates to the blocks that need them.

        ``is_reported`` means that ``state`` already includes the partial aggregates emitted by the previous sweep.
        """
        blocks = self._blocks
        node_states = _STATES.among(state)
        partial_sums = (
            state if is_reported else blocks.apply_with(steps.report, links, state)
        )
        totals = blocks.apply(steps.answer, _SHARES.among(partial_sums, _TALLIES))
        return blocks.apply_with(steps.announce, links, totals.union(node_states))


class _BlockTasks:
    """Per-block operations for one level. Nodes and communities are partitioned by id modulo the block count.

    To avoid skew, a hub's links are stored in its neighbours' blocks and aggregated in the communities' blocks.
    """

    def __init__(
        self, blocks: int, volume: int, hubs: np.ndarray, hub_degrees: np.ndarray
    ):
        self._blocks = blocks
        self._volume = volume
        self._hubs = hubs
        self._hub_degrees = hub_degrees

    def deal(self, _: int, rows: pa.Table) -> pa.Table:
        """Sum the weights of each link and route it to the blocks of both endpoints."""
        low, high, weights = sums_by_pair(*_LINKS.unpack(rows))
        nodes = np.append(low, high)
        neighbours = np.append(high, low)
        weights = np.tile(weights, 2)
        mask = ~np.isin(nodes, self._hubs) | np.isin(neighbours, self._hubs)
        return _LINKS.pack(
            nodes[mask] % self._blocks, nodes[mask], neighbours[mask], weights[mask]
        )

    def report(self, block: int, links: pa.Table, rows: pa.Table) -> pa.Table:
        return self._report(block, _LINKS.unpack(links), *_unpack_sorted(_STATES, rows))

    def answer(self, _: int, rows: pa.Table) -> pa.Table:
        """Sum the volumes of this block's communities and emit each hub's best and current community among them."""
        communities, blocks, partial_volumes = _SHARES.unpack(rows)
        community_ids, volumes = sums_by(communities, partial_volumes)
        hubs, candidate_ids, weights, is_own = sums_by_pair(*_TALLIES.unpack(rows))
        candidates = (
            hubs,
            candidate_ids,
            weights,
            is_own,
            volumes[np.searchsorted(community_ids, candidate_ids)],
        )
        best_idx = self._best(
            *candidates, self._hub_degrees[np.searchsorted(self._hubs, hubs)]
        )
        selected_idx = np.union1d(best_idx, np.flatnonzero(is_own))
        return pa.concat_tables(
            [
                _VOLUMES.pack(
                    blocks,
                    communities,
                    volumes[np.searchsorted(community_ids, communities)],
                ),
                _OFFERS.pack(
                    hubs[selected_idx] % self._blocks,
                    *(column[selected_idx] for column in candidates),
                ),
            ]
        )

    def announce(self, block: int, links: pa.Table, rows: pa.Table) -> pa.Table:
        """Send each node's community and community volume to its own block and its neighbours' blocks."""
        nodes, degrees, communities = _unpack_sorted(_STATES, rows)
        community_ids, volumes = _unpack_sorted(_VOLUMES, rows)
        volumes = volumes[np.searchsorted(community_ids, communities)]
        sources, neighbours, _ = _LINKS.unpack(links)
        hubs = self._hubs[self._hubs % self._blocks == block]
        hub_routes = (hubs[:, None] * self._blocks + np.arange(self._blocks)).ravel()
        routes = [
            sources * self._blocks + neighbours % self._blocks,
            nodes * self._blocks + block,
            hub_routes,
        ]
        routes = np.sort(np.concatenate(routes))
        routed_nodes, blocks = np.divmod(routes[run_starts(routes)], self._blocks)
        idx = np.searchsorted(nodes, routed_nodes)
        assignments = _PLACES.pack(blocks, routed_nodes, communities[idx], volumes[idx])
        forwarded = [
            _STATES.pack(block, nodes, degrees, communities),
            _OFFERS.pack(block, *_OFFERS.unpack(rows)),
        ]
        return pa.concat_tables([assignments, *forwarded])

    def choose(
        self, sweep: int, block: int, links: pa.Table, rows: pa.Table
    ) -> pa.Table:
        """Return the next state, its partial aggregates, and the metrics of the current state."""
        nodes, degrees, current = _unpack_sorted(_STATES, rows)
        links, (known_nodes, communities, volumes) = _LINKS.unpack(
            links
        ), _PLACES.unpack(rows)
        from_non_hub = ~np.isin(links[0], self._hubs)
        sources, neighbours, weights = (column[from_non_hub] for column in links)
        non_hubs = nodes[~np.isin(nodes, self._hubs)]
        idx = _lookup_indices(known_nodes, np.append(neighbours, non_hubs))
        sources, weights = np.append(sources, non_hubs), np.append(
            weights, np.zeros_like(non_hubs)
        )
        order = np.argsort(pair_keys(sources, communities[idx]))
        sources, idx = sources[order], idx[order]
        starts = run_starts(sources, communities[idx])
        weights, is_own = (
            np.add.reduceat(column, starts)
            for column in (weights[order], order >= len(neighbours))
        )
        local_candidates = (
            sources[starts],
            communities[idx[starts]],
            weights,
            is_own,
            volumes[idx[starts]],
        )
        del sources, neighbours, idx, order, starts

        best = current.copy()
        internal_weight = 0
        expected = 0
        for candidates in (local_candidates, _unpack_sorted(_OFFERS, rows)):
            sources, candidate_ids, weights, is_own, volumes = candidates
            idx = np.searchsorted(nodes, sources)
            own_idx = np.flatnonzero(is_own)
            best_idx = self._best(*candidates, degrees[idx])
            best[idx[best_idx]] = candidate_ids[best_idx]
            internal_weight += int(weights[own_idx].sum())
            expected += (
                int(
                    degrees[idx[own_idx]].astype(object)
                    @ volumes[own_idx].astype(object)
                )
                if len(own_idx)
                else 0
            )
        next_communities = np.where(
            xxhash64(nodes, f"sweep {sweep}") % 100 < MOVING_PERCENT, best, current
        )
        state = _STATES.pack(block, nodes, degrees, next_communities)
        result = pa.concat_tables(
            [state, self._report(block, links, nodes, degrees, next_communities)]
        )
        expected = pa.array([expected], pa.decimal128(38))
        metrics = pa.table(
            {
                "inside": [internal_weight],
                "expected": expected,
                "restless": [int((best != current).sum())],
            }
        )
        return pa.concat_tables([result, metrics], promote_options="default")

    def contract(self, _: int, links: pa.Table, rows: pa.Table) -> pa.Table:
        """Return this block's inter-community links and the volumes of the communities they connect."""
        sources, neighbours, weights = _LINKS.unpack(links)
        known_nodes, communities, volumes = _PLACES.unpack(rows)
        src, dst = np.split(
            _lookup_indices(known_nodes, np.append(sources, neighbours)), 2
        )
        is_only_copy = np.isin(neighbours, self._hubs) & ~np.isin(sources, self._hubs)
        # Emit each link from the endpoint with the lower community id, so more parallel links are summed locally.
        mask = (communities[src] < communities[dst]) | is_only_copy & (
            communities[src] != communities[dst]
        )
        src, dst = src[mask], dst[mask]
        linked_ids, first_idx = np.unique(
            communities[np.append(src, dst)], return_index=True
        )
        packed_volumes = _VOLUMES.pack(
            linked_ids % self._blocks,
            linked_ids,
            volumes[np.append(src, dst)[first_idx]],
        )
        merged_links = _partition_edges(
            self._blocks, communities[src], communities[dst], weights[mask]
        )
        return pa.concat_tables([merged_links, packed_volumes])

    def _report(
        self,
        block: int,
        links: list[np.ndarray],
        nodes: np.ndarray,
        degrees: np.ndarray,
        communities: np.ndarray,
    ) -> pa.Table:
        """Pre-aggregate node degrees and hub link weights by community, and route them to the communities' blocks."""
        community_ids, partial_volumes = sums_by(communities, degrees)
        to_hub = np.isin(links[1], self._hubs)
        is_hub = np.isin(nodes, self._hubs)
        sources, hubs, weights = (column[to_hub] for column in links)
        hub_weights = sums_by_pair(
            np.append(hubs, nodes[is_hub]),
            np.append(
                communities[np.searchsorted(nodes, sources)], communities[is_hub]
            ),
            np.append(weights, np.zeros(is_hub.sum(), np.int64)),
            np.repeat([0, 1], [len(hubs), is_hub.sum()]),
        )
        partial_volumes = _SHARES.pack(
            community_ids % self._blocks,
            community_ids,
            np.full(len(community_ids), block),
            partial_volumes,
        )
        return pa.concat_tables(
            [
                partial_volumes,
                _TALLIES.pack(hub_weights[1] % self._blocks, *hub_weights),
            ]
        )

    def _best(self, *candidates: np.ndarray) -> np.ndarray:
        """Return the index of each node's best candidate. The columns must be sorted by node and end with its degree."""
        nodes, communities, weights, is_own, volumes, degrees = candidates
        gains = (
            weights
            - degrees.astype(float) * (volumes - is_own * degrees) / self._volume
        )
        best_idx = np.arange(len(nodes))
        # Break ties in favour of the current community, then by a community hash that is the same for all nodes.
        for criterion in (
            gains.take,
            is_own.take,
            lambda idx: xxhash64(communities[idx]),
        ):
            values = criterion(best_idx)
            starts = run_starts(nodes[best_idx])
            best_idx = best_idx[
                values
                == np.maximum.reduceat(values, starts).repeat(
                    np.diff(starts, append=len(best_idx))
                )
            ]
        return best_idx


def _partition_edges(
    blocks: int,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | None = None,
) -> pa.Table:
    """Normalize edges to weighted (low, high) links and partition them by the sum of their endpoints."""
    weights = np.ones_like(sources) if weights is None else weights
    low, high, weights = sums_by_pair(
        np.minimum(sources, targets), np.maximum(sources, targets), weights
    )
    return _LINKS.pack((low + high) % blocks, low, high, weights)


def _deduplicate_links(blocks: int, block: int, rows: pa.Table) -> pa.Table:
    """Return the distinct links with weight 1, along with their contribution to each node's degree."""
    low, high = sums_by_pair(*_LINKS.unpack(rows)[:2])
    nodes, degrees = np.unique(np.append(low, high), return_counts=True)
    partial_degrees = _SHARES.pack(
        nodes % blocks, nodes, np.full(len(nodes), block), degrees
    )
    return pa.concat_tables(
        [_LINKS.pack(block, low, high, np.ones_like(low)), partial_degrees]
    )


def _init_singleton_states(block: int, rows: pa.Table) -> pa.Table:
    nodes, degrees = sums_by(*_SHARES.unpack(rows)[::2])
    return _STATES.pack(block, nodes, degrees, nodes)


def _init_merged_states(block: int, rows: pa.Table) -> pa.Table:
    communities, volumes = _VOLUMES.unpack(rows)
    nodes, first_idx = np.unique(communities, return_index=True)
    return _STATES.pack(block, nodes, volumes[first_idx], nodes)


def _unpack_states(state: DataFrame) -> DataFrame:
    def unpack(batches):
        for batch in batches:
            yield pa.record_batch(
                _STATES.unpack(batch), names=["node", "degree", "community"]
            )

    return state.mapInArrow(unpack, "node bigint, degree bigint, community bigint")


def _unpack_sorted(records: Records, rows: pa.Table) -> list[np.ndarray]:
    columns = records.unpack(rows)
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def _lookup_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    return pc.index_in(pa.array(values), pa.array(known)).to_numpy()
