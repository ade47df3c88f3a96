"""Pair generation within groups and set overlap joins."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct

from citeloom.operators.joins import SkewJoin, skew_join
from citeloom.operators.ordering import with_stored_position
from citeloom.operators.packed import Blocks, Records, pack_rows, pair_keys, run_starts
from citeloom.operators.sizing import cluster_parallelism, estimate_core_count
from citeloom.sources.scratch import (
    eager_shuffle_cleanup,
    save,
    save_with_count,
    scratch_folder,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task processes at most roughly TILE_SIDE x TILE_SIDE pairs of one group at a time.
TILE_SIDE = 256

# Approximate maximum number of candidate pairs counted per task.
BLOCK_PAIRS = 3_000_000


def pairs_within(
    df: DataFrame, group: str, member: str, size: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Generate all pairs ``a`` < ``b`` of each group's distinct members. Use when the pairs are the desired output.

    ``size`` names the column with the group's member count, and ``carry`` lists group-level columns to
    pass through. Large groups are hashed into blocks, and each pair of blocks (a tile) is shuffled
    independently, so no task holds a whole group and pair generation is spread across the cluster.
    """
    tile_keys = [group, "_low", "_high"]
    tiles_df = (
        df.selectExpr(
            group, member, *carry, f"int(ceil({size} / {TILE_SIDE})) AS _blocks"
        )
        .selectExpr(
            "*",
            f"pmod(hash({member}), _blocks) AS _own",
            "explode(sequence(0, _blocks - 1)) AS _other",
        )
        .selectExpr(
            group,
            member,
            *carry,
            "_own",
            "least(_own, _other) AS _low",
            "greatest(_own, _other) AS _high",
        )
        # An explicit partition count stops AQE from coalescing these partitions, which are small until exploded.
        .repartition(cluster_parallelism(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys, *carry)
        .agg(
            expr(f"collect_list({member}) FILTER (WHERE _own = _low) AS _rows"),
            expr(f"collect_list({member}) FILTER (WHERE _own = _high) AS _columns"),
        )
    )
    return (
        tiles_df.selectExpr(
            *carry, "_low = _high AS _diagonal", "_columns", "explode(_rows) AS _x"
        )
        .selectExpr(*carry, "_diagonal", "_x", "explode(_columns) AS _y")
        .filter("NOT _diagonal OR _x < _y")
        .selectExpr(*carry, "least(_x, _y) AS a", "greatest(_x, _y) AS b")
    )


def overlapping_sets(memberships_df: DataFrame, min_overlap: int) -> DataFrame:
    """Return exactly the pairs of sets sharing at least ``min_overlap`` items: a < b, shared, size_a and size_b.

    ``memberships_df`` has two columns, the set name and an item; duplicate rows are ignored.

    Uses prefix filtering. Items are ranked by ascending frequency, and each set's ``min_overlap - 1``
    most frequent items form its suffix (the ``tail_*`` columns). A qualifying pair must share an item
    in both prefixes, so only prefix items generate candidates, and an item found in nearly every set
    generates none. Suffixes are carried with each member, so few suffix items need a lookup.

    Candidates far outnumber both input and output rows, so they are packed for the shuffle and never saved.
    """
    if min_overlap < 1:
        raise ValueError("sets must share at least one item")
    spark = memberships_df.sparkSession
    items_df = memberships_df.toDF("name", "item")
    suffix_cols = [f"tail_{index}" for index in range(min_overlap - 1)]
    with scratch_folder(spark, "overlap") as folder, eager_shuffle_cleanup(spark):
        codes_df = with_stored_position(
            save(items_df.select("name").distinct(), folder)
        ).toDF("name", "code")
        item_counts_df = items_df.groupBy("item").count().orderBy("count", "item")
        ranks_df = with_stored_position(
            save(item_counts_df.select("item"), folder)
        ).toDF("item", "rank")
        # Codes, ranks and sets all grow with the input, so none of them is broadcast.
        ranked_df = items_df
        for join_key, lookup_df in (("item", ranks_df), ("name", codes_df)):
            ranked_df = (
                SkewJoin(items_df, join_key)
                .join(ranked_df, lookup_df, bulky=True)
                .drop(join_key)
            )
        ranked_df, membership_count = save_with_count(ranked_df.distinct(), folder)
        sets_df = save(_summarize_sets(ranked_df, len(suffix_cols)), folder)

        enriched_df = (
            SkewJoin(ranked_df, "code")
            .join(ranked_df, sets_df, bulky=True)
            .select("rank", "code", "mask", *suffix_cols)
        )
        prefixes_df = save(
            enriched_df.filter("rank < tail_0") if suffix_cols else enriched_df, folder
        )
        group_sizes_df = save(
            prefixes_df.groupBy("rank")
            .agg(count("*").alias("holders"))
            .filter("holders > 1"),
            folder,
        )
        candidate_count = group_sizes_df.selectExpr(
            "nvl(sum(holders / 2 * (holders - 1)), 0)"
        ).first()[0]
        # The size of a group matters only if it exceeds one tile.
        large_groups_df = save(
            group_sizes_df.filter(col("holders") > TILE_SIDE), folder
        )
        members_df = skew_join(prefixes_df, large_groups_df, "rank", how="left").fillna(
            1, ["holders"]
        )
        members_df = members_df.withColumn(
            "member", struct(*suffix_cols, "code", "mask")
        )
        candidates_df = _count_suffix_overlap(
            pairs_within(members_df, "rank", "member", "holders"), suffix_cols
        )

        min_blocks = math.ceil((candidate_count + membership_count) / BLOCK_PAIRS)
        counter = _OverlapCounter(
            max(estimate_core_count(prefixes_df, effort=4), min_blocks), suffix_cols
        )
        pairs_df = encoded_pairs_df = save(
            counter.qualified(candidates_df, prefixes_df.select("code", "rank"))
        )
        names_df = save(
            sets_df.join(codes_df, "code").selectExpr(
                "code", "struct(name, size) AS set"
            )
        )
    for side in "ab":
        join_key = f"code_{side}"
        pairs_df = (
            SkewJoin(encoded_pairs_df, join_key)
            .join(pairs_df, names_df.toDF(join_key, f"set_{side}"), bulky=True)
            .drop(join_key)
        )
    ordered_df = pairs_df.selectExpr(
        "least(set_a, set_b) AS a", "greatest(set_a, set_b) AS b", "shared"
    )
    return ordered_df.selectExpr(
        "a.name AS a", "b.name AS b", "shared", "a.size AS size_a", "b.size AS size_b"
    )


def _count_suffix_overlap(
    candidates_df: DataFrame, suffix_cols: Sequence[str]
) -> DataFrame:
    """Return each candidate pair's codes, suffix overlap count, and unresolved item ranks (0 where resolved).

    Members are ordered by suffix, so a's suffix starts no later than b's. Any shared item that is not in both
    prefixes is therefore in a's suffix. Such an item is either found in b's suffix or can only be in b's prefix,
    in which case it needs a lookup unless b's bitmask rules it out.
    """
    match_exprs = [
        f"int(a.{a_col} IN ({', '.join(f'b.{b_col}' for b_col in suffix_cols)}))"
        for a_col in suffix_cols
    ]
    unresolved_exprs = [
        f"if(a.{a_col} < b.tail_0 AND b.mask & {_hashed_bit(f'a.{a_col}')} != 0, a.{a_col}, 0)"
        for a_col in suffix_cols
    ]
    overlap_df = candidates_df.selectExpr(
        "a.code", "b.code", " + ".join(["0", *match_exprs]), *unresolved_exprs
    )
    return overlap_df.toDF("code_a", "code_b", "in_tails", *suffix_cols)


class _OverlapCounter:
    """Counts the items shared by candidate pairs. Each step partitions on two keys to avoid skew by set or item."""

    def __init__(self, num_blocks: int, suffix_cols: Sequence[str]):
        self._blocks = Blocks(num_blocks)
        self._at_least = len(suffix_cols) + 1
        self._proposed = Records(
            "proposed",
            a="i8",
            b="i8",
            in_tails="i4",
            **dict.fromkeys(suffix_cols, "i8"),
        )
        self._held = Records("held", code="i8", rank="i8")
        self._asked = Records("asked", a="i8", b="i8", known="i8", rank="i8")
        self._answered = Records("answered", a="i8", b="i8", known="i8", hit="i1")

    def qualified(self, candidates_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
        """Return the pairs (code_a, code_b, shared) that meet the overlap threshold."""
        requests_df = self._blocks.apply(
            self._count, pack_rows(candidates_df, self._pack_proposed)
        )
        results_df = self._blocks.apply(
            self._look_up, requests_df.union(pack_rows(prefixes_df, self._pack_held))
        )
        return self._blocks.apply(
            self._total, results_df, "code_a bigint, code_b bigint, shared bigint"
        )

    def _block_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first + second) % self._blocks.count

    def _pack_proposed(self, *columns: np.ndarray) -> pa.Table:
        sort_indices = np.argsort(pair_keys(*columns[:2]))
        a, b, *rest = (column[sort_indices] for column in columns)
        return self._proposed.pack(self._block_of(a, b), a, b, *rest)

    def _pack_held(self, codes: np.ndarray, ranks: np.ndarray) -> pa.Table:
        return self._held.pack(self._block_of(codes, ranks), codes, ranks)

    def _count(self, block: int, table: pa.Table) -> pa.Table:
        """Emit pairs that already meet the threshold, plus lookups for unresolved items of all pairs that can."""
        a, b, suffix_overlap, *unresolved_ranks = self._proposed.unpack(table)
        keys = pair_keys(a, b)
        sort_indices = np.argsort(keys)
        starts = run_starts(keys[sort_indices])
        a, b, suffix_overlap, *unresolved_ranks = (
            column[sort_indices[starts]]
            for column in (a, b, suffix_overlap, *unresolved_ranks)
        )
        known_overlap = np.diff(starts, append=len(keys)) + suffix_overlap
        qualifies = known_overlap >= self._at_least
        can_qualify = (
            known_overlap + sum(ranks > 0 for ranks in unresolved_ranks)
            >= self._at_least
        )
        packed = [
            self._answered.pack(
                block,
                a[qualifies],
                b[qualifies],
                known_overlap[qualifies],
                np.zeros(qualifies.sum()),
            )
        ]
        for ranks in unresolved_ranks:
            idx = np.flatnonzero(can_qualify & (ranks > 0))
            packed.append(
                self._asked.pack(
                    self._block_of(b[idx], ranks[idx]),
                    a[idx],
                    b[idx],
                    known_overlap[idx],
                    ranks[idx],
                )
            )
        return pa.concat_tables(packed)

    def _look_up(self, block: int, table: pa.Table) -> pa.Table:
        """Add a hit for each unresolved item found in b's prefix."""
        (a, b, known_overlap, lookup_ranks), (codes, ranks) = self._asked.unpack(
            table
        ), self._held.unpack(table)
        lookup_keys, prefix_keys = np.split(
            pair_keys(np.append(b, codes), np.append(lookup_ranks, ranks)), [len(b)]
        )
        idx = np.flatnonzero(pc.is_in(pa.array(lookup_keys), pa.array(prefix_keys)))
        hits = self._answered.pack(
            self._block_of(a[idx], b[idx]),
            a[idx],
            b[idx],
            known_overlap[idx],
            np.ones(len(idx)),
        )
        return pa.concat_tables(
            [hits, self._answered.pack(block, *self._answered.unpack(table))]
        )

    def _total(self, _: int, table: pa.Table) -> pa.Table:
        a, b, known_overlap, hits = self._answered.unpack(table)
        _, first_idx, pair_idx = np.unique(
            pair_keys(a, b), return_index=True, return_inverse=True
        )
        overlap = known_overlap[first_idx] + np.bincount(pair_idx, hits).astype(
            np.int64
        )
        return pa.table(
            {"code_a": a[first_idx], "code_b": b[first_idx], "shared": overlap}
        ).filter(overlap >= self._at_least)


def _hashed_bit(rank: str) -> str:
    return f"shiftleft(1L, hash({rank}) & 63)"


def _summarize_sets(ranked_df: DataFrame, suffix_length: int) -> DataFrame:
    """Return one row per set that is large enough to meet the overlap threshold.

    Each row has the set's code, its size, a bitmask with one hashed bit per item, and its suffix in rank order.
    """
    sets_df = ranked_df.groupBy("code").agg(
        count("*").alias("size"), expr(f"bit_or({_hashed_bit('rank')}) AS mask")
    )
    sets_df = sets_df.filter(col("size") > suffix_length)
    if suffix_length:
        # Spark also applies this window limit before the shuffle, so even a huge set shuffles only a few rows.
        row_number = F.row_number().over(
            Window.partitionBy("code").orderBy(desc("rank"))
        )
        suffix_items_df = ranked_df.withColumn("place", row_number).filter(
            col("place") <= suffix_length
        )
        suffix_aggs = [
            expr(f"max(rank) FILTER (WHERE place = {suffix_length - i}) AS tail_{i}")
            for i in range(suffix_length)
        ]
        sets_df = sets_df.join(
            suffix_items_df.groupBy("code").agg(*suffix_aggs), "code"
        )
    return sets_df
