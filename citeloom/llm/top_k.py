"""Exact top-k maximum inner product search with block-max pruning.

A vector's components are its *terms*, with integer *impacts*. Candidates are sorted by id and split into blocks,
each with a maximum and minimum impact per term. For a query, summing the largest possible contribution of each
term gives an upper bound on every score in the block. Blocks are scored from a forward index in descending order
of upper bound, until the next bound falls below the k-th score (Mallia, Suel and Tonellotto, "Faster learned
sparse retrieval with block-max pruning", SIGIR 2024). Pruning depends on the data: most blocks are skipped if
vectors are sparse or adjacent ids have similar vectors, few if vectors are dense and randomly ordered.

Neither side is broadcast. Each task searches one candidate segment for one query group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    row_number,
    transform,
    when,
)

from citeloom.llm import arrays
from citeloom.sources.scratch import save_with_count

# Sentinel lower than any score that vectors within the norm limit can produce.
NO_SCORE = np.iinfo(np.int64).min
MAX_SQUARED_LENGTH = 2.0**62

# Blocks scored per query between top-k updates. The step size doubles as the k-th score stabilizes.
FIRST_STEP_BLOCKS = 2
MAX_STEP_BLOCKS = 64

_HIT_COLUMNS = ["query_id", "vec_id", "score"]


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to the integer ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or has a norm so large that its
    scores could overflow 64 bits.
    """
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    squared_length = aggregate(
        scaled, lit(0.0), lambda acc, component: acc + component * component
    )
    return when(
        squared_length < MAX_SQUARED_LENGTH,
        transform(scaled, lambda component: floor(component)),
    )


class BlockIndex:
    """Block-max index of one candidate segment, sorted by id. The last block is padded by repeating its last row."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, block_rows: int):
        order = np.pad(np.argsort(ids), (0, -len(ids) % block_rows), "edge").reshape(
            -1, block_rows
        )
        self._peak = int(np.abs(impacts).max())
        self._ids = ids[order]
        self._is_real = np.arange(order.size).reshape(order.shape) < len(ids)
        self._forward = impacts.astype(np.min_scalar_type(-self._peak - 1))[order]
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ids and scores for each query, padding the scores with :data:`NO_SCORE`."""
        bounds = self._bounds(queries)
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        weights = queries.astype(self._exact_type(queries))
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), NO_SCORE)
        step = slice(0, FIRST_STEP_BLOCKS)
        # Do not prune a block whose bound equals the k-th score: it may contain a tie with a smaller id.
        while (
            should_score := np.take_along_axis(bounds, block_order[:, step], 1)
            >= top_scores[:, -1:]
        ).any():
            query_idx = np.nonzero(should_score)[0]
            block_idx = block_order[:, step][should_score]
            scores = self._scores(weights, query_idx, block_idx)
            pair_idx, row_idx = np.nonzero(scores >= top_scores[query_idx, -1:])
            query_idx = query_idx[pair_idx]
            block_idx = block_idx[pair_idx]
            scores = scores[pair_idx, row_idx]
            ids = self._ids[block_idx, row_idx]
            mask = self._is_real[block_idx, row_idx] & (
                (scores > top_scores[query_idx, -1]) | (ids < top_ids[query_idx, -1])
            )
            if excluded_ids is not None:
                mask &= ids != excluded_ids[query_idx]
            top_ids, top_scores = _merge_top_k(
                top_ids, top_scores, query_idx[mask], ids[mask], scores[mask]
            )
            step = slice(step.stop, step.stop + min(step.stop, MAX_STEP_BLOCKS))
        return top_ids, top_scores

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return the fastest dtype that represents every partial sum of a score exactly."""
        max_abs_score = (
            max(self._peak, 1) * np.abs(queries).sum(axis=1, dtype=float).max()
        )
        return (
            np.float32
            if max_abs_score < 2**24
            else np.float64 if max_abs_score < 2**52 else np.int64
        )

    def _scores(
        self, weights: np.ndarray, query_idx: np.ndarray, block_idx: np.ndarray
    ) -> np.ndarray:
        """Compute one row of scores per (query, block) pair, reading each block once for all its queries."""
        self.blocks_scored += len(block_idx)
        scores = np.empty((len(block_idx), self._ids.shape[1]), np.int64)
        by_block = np.argsort(block_idx)
        for pair_idx in np.split(
            by_block, np.flatnonzero(arrays.change_mask(block_idx[by_block]))[1:]
        ):
            scores[pair_idx] = weights[query_idx[pair_idx]] @ self._forward[
                block_idx[pair_idx[0]]
            ].T.astype(weights.dtype)
        return scores

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        weights = queries.astype(float)
        bounds = (
            weights.clip(min=0) @ self._forward.max(axis=1).T
            + weights.clip(max=0) @ self._forward.min(axis=1).T
        )
        rounding_margin = (
            np.finfo(float).eps
            * (weights.shape[1] + 4)
            * self._peak
            * np.abs(weights).sum(axis=1)
        )
        return bounds + rounding_margin[:, None]


@dataclass(frozen=True)
class TopK:
    """Finds the top ``k`` candidates per query. The size settings limit task memory and do not affect the result."""

    k: int = 10
    skip_own_id: bool = True
    block_rows: int = 16
    segment_rows: int = 8_192
    group_rows: int = 1_024

    def __post_init__(self):
        if min(self.k, self.block_rows, self.segment_rows, self.group_rows) < 1:
            raise ValueError("k and the sizes must be positive")

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the top-k candidates for each query as (query_id, rank, vec_id, score) rows.

        Both inputs need ``vec_id`` and ``impacts`` (see :func:`quantize`); other columns are ignored.
        Ranks start at 1, and ties go to the smaller id. A query gets all candidates if there are fewer than k.
        Rows with a null id or vector are dropped, and the rest are deduplicated by id, keeping the greatest
        vector. Shorter or empty vectors are zero-padded.
        """
        queries, query_count = save_with_count(_get_valid_vectors(queries))
        candidates, candidate_count = save_with_count(_get_valid_vectors(candidates))
        num_groups = max(1, math.ceil(query_count / self.group_rows))
        num_segments = max(1, math.ceil(candidate_count / self.segment_rows))
        id_bucket_expr = f"vec_id div {self.block_rows}"
        tiled_queries = queries.selectExpr(
            "*",
            f"{_explode_range(num_segments)} AS segment",
            f"pmod(xxhash64(vec_id), {num_groups}) AS group",
        )
        tiled_candidates = candidates.selectExpr(
            "*",
            f"pmod(xxhash64({id_bucket_expr}), {num_segments}) AS segment",
            f"{_explode_range(num_groups)} AS group",
        )
        tiles = tiled_queries.groupBy("segment", "group").cogroup(
            tiled_candidates.groupBy("segment", "group")
        )
        search_tile = partial(_search_tile, self.k, self.skip_own_id, self.block_rows)
        hits = tiles.applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= self.k
        )


def _merge_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new hits into each query's top-k ids and scores. ``query_idx`` maps each hit to its query."""
    num_queries, k = top_scores.shape
    query_idx = np.append(np.repeat(np.arange(num_queries), k), query_idx)
    ids = np.append(top_ids, ids)
    scores = np.append(top_scores, scores)
    top_idx = np.lexsort((ids, ~scores, query_idx))[
        arrays.lengths_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
    ]
    return ids[top_idx], scores[top_idx]


def _search_tile(
    k: int, skip_own_id: bool, block_rows: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.table({name: np.zeros(0, np.int64) for name in _HIT_COLUMNS})
    num_terms = max(
        1,
        *(
            arrays.list_lengths(table["impacts"]).max()
            for table in (queries, candidates)
        ),
    )
    index = BlockIndex(
        candidates["vec_id"].to_numpy(), _to_matrix(candidates, num_terms), block_rows
    )
    query_ids = queries["vec_id"].to_numpy()
    ids, scores = index.search(
        _to_matrix(queries, num_terms), k, query_ids if skip_own_id else None
    )
    is_hit = scores != NO_SCORE
    return pa.table(
        [np.repeat(query_ids, is_hit.sum(axis=1)), ids[is_hit], scores[is_hit]],
        _HIT_COLUMNS,
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    non_null_vectors = vectors.selectExpr(
        "bigint(vec_id)", "CAST(impacts AS array<bigint>)"
    ).dropna()
    return non_null_vectors.groupBy("vec_id").agg(F.max("impacts").alias("impacts"))


def _explode_range(count: int) -> str:
    return f"explode(sequence(0L, {count - 1}L))"


def _to_matrix(vectors: pa.Table, num_terms: int) -> np.ndarray:
    impacts = vectors["impacts"].combine_chunks()
    matrix = np.zeros((len(impacts), num_terms), np.int64)
    matrix[arrays.expand_runs(arrays.list_lengths(impacts))] = (
        impacts.flatten().to_numpy()
    )
    return matrix
