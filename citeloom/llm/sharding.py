"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level every child is scored as ``ln(u) / weight``, where ``u`` is a hash of the key and the child's name,
and the highest score is selected. Children are thus picked in proportion to their weights, and a child's score is
independent of its siblings (as in Weil et al., "CRUSH", SC 2006). When weights change, a document moves only into
or out of a subtree whose weight changed, never between two unchanged subtrees.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from hashlib import blake2b

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    expr,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from citeloom.llm.frames import RunningTotal

LEVELS = ("region", "rack", "shard")


class ShardTree:
    """Shard topology, given as ``{region: {rack: {shard number: weight}}}``. A shard of weight 0 gets no rows."""

    def __init__(self, regions: Mapping[str, Mapping[str, Mapping[int, float]]]):
        shards = [
            item
            for racks in regions.values()
            for rack in racks.values()
            for item in rack.items()
        ]
        weights = dict(shards).values()
        if len(weights) < len(shards):
            raise ValueError("a shard number occurs twice")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite, none negative and one positive")
        self._regions = regions

    @classmethod
    def filled(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
    ) -> ShardTree:
        """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order.

        Adding a shard moves rows only into and within the last region. If it starts a new region, as the
        13th, 25th and so on do by default, rows move only into the new shard itself.
        """
        regions: dict[str, dict[str, dict[int, float]]] = {}
        for shard in range(n_shards):
            region, rack = divmod(shard // shards_per_rack, racks_per_region)
            regions.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[
                shard
            ] = 1.0
        return cls(regions)

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard for ``key``, determined only by the key and the tree. Null is a valid key."""

        def score_node(node: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key, node["seed"]), 11) + 0.5
            ) / 2.0**53
            return struct(
                (ln(uniform) / node["weight"]).alias("draw"),
                node["below"].alias("below"),
            )

        subtree = expr(_subtree_literal(self._regions, ())[0])
        for _ in LEVELS:
            subtree = array_max(transform(subtree, score_node))["below"]
        return subtree


def assign_shards(
    docs: DataFrame, tree: ShardTree, key: Column | str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, ordered by a hash of id and text.

    With ``key="text"`` identical texts share a shard. Rows with a null key all go to one shard. Duplicate rows
    get adjacent slots. Null, empty and long texts get no special handling. Slot numbering for each shard is
    distributed across tasks.
    """
    running_count = RunningTotal(
        docs, tree.shard_of(key), xxhash64("doc_id", "text"), lit(1)
    )
    return running_count.rows_with(
        lambda row: struct(row["group"].alias("shard"), row["before"].alias("slot"))
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write rows to ``shard=<n>`` partitions in a new folder. Reading a shard's files by name gives slot order."""
    sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(folder, partitionBy="shard")


def _subtree_literal(node: Mapping | float, path: tuple) -> tuple[str, float]:
    """Return a node's subtree as a SQL literal, along with its total weight."""
    if len(path) == len(LEVELS):
        return str(int(path[-1])), float(node)
    children, total_weight = [], 0.0
    for name, child in node.items():
        child_sql, weight = _subtree_literal(child, (*path, name))
        seed = int.from_bytes(
            blake2b(repr((*path, name)).encode(), digest_size=7).digest()
        )
        if weight:
            children.append(
                f"named_struct('seed', {seed}L, 'weight', {weight!r}D, 'below', {child_sql})"
            )
            total_weight += weight
    return f"array({', '.join(children)})", total_weight
