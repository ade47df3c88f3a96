"""A unigram model with add-one smoothing, used as the baseline for other language models.

Tokens are ASCII-lowercased words plus one end-of-text token per text. All tokens are counted by 64-bit hash.
Frequent tokens are bounded in number, so their counts are broadcast; rare tokens are looked up with a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
    rint,
    struct,
)

from citeloom.llm import arrays
from citeloom.llm.batches import map_chunks, map_rows
from citeloom.llm.frames import checkpoint_step, temp_column_name, with_struct_fields
from citeloom.llm.words import Words
from citeloom.operators.joins import skew_join

END_OF_TEXT = 0

# Logarithms are summed as fixed-point multiples of this unit, so the result is independent of summation order.
LOG_UNIT = 2.0**-32


@dataclass(frozen=True)
class UnigramModel:
    """A fitted model: the (token, count) table ``counts``, with its total token count and vocabulary size."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count the tokens in every row, including duplicate rows. Null text is treated as empty."""
        partial_counts = map_chunks(
            docs.select("text"), _count_tokens, "token long, count long"
        )
        counts = checkpoint_step(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        total_tokens, distinct_tokens = counts.agg(F.sum("count"), count("*")).first()
        return cls(counts, total_tokens or 0, distinct_tokens)

    def score(self, docs: DataFrame, max_broadcast_tokens: int = 1 << 22) -> DataFrame:
        """Score each row, replacing its text with ``n_tokens``, ``n_known`` (tokens seen in training) and
        ``base_score``, the sum of log10((count + 1) / (total tokens + distinct tokens + 1)).

        Tokens with a relative frequency of at least ``1 / max_broadcast_tokens`` are broadcast. This caps the
        broadcast size and does not affect the result. Null or empty text has only the end-of-text token.
        """
        frequent = self.counts.filter(
            col("count") >= self.tokens / max_broadcast_tokens
        )
        frequent = (
            frequent.select("token", _fixed_point_log_count().alias("units"))
            .toArrow()
            .sort_by("token")
        )
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in frequent.columns]
        )
        schema = "n_tokens long, units long, rare array<long>"
        lookup_result = map_rows(
            lambda chunk: _look_up(chunk, *broadcast_lookup.value), schema, "text"
        )

        row_id_col, head_col, tail_col = (
            temp_column_name(docs, f"unigram_{label}")
            for label in ("row", "head", "tail")
        )
        indexed_docs = checkpoint_step(
            docs.withColumn(head_col, lookup_result)
            .drop("text")
            .withColumn(row_id_col, monotonically_increasing_id())
        )
        rare_tokens = indexed_docs.select(
            col(row_id_col).alias("row"), explode(col(head_col)["rare"]).alias("token")
        )
        matches_by_row = skew_join(rare_tokens, self.counts, "token").groupBy(
            col("row").alias(row_id_col)
        )
        tail_stats = matches_by_row.agg(
            struct(
                count("*").alias("n_known"),
                F.sum(_fixed_point_log_count()).alias("units"),
            ).alias(tail_col)
        )
        result_expr = f"""struct(
            {head_col}.n_tokens,
            {head_col}.n_tokens - size({head_col}.rare) + nvl({tail_col}.n_known, 0) AS n_known,
            ({head_col}.units + nvl({tail_col}.units, 0)) * {LOG_UNIT!r}D
                - {head_col}.n_tokens * log10({self.tokens + self.distinct_tokens + 1}) AS base_score)"""
        return with_struct_fields(
            indexed_docs.join(tail_stats, row_id_col, "left"), expr(result_expr)
        ).drop(row_id_col, head_col, tail_col)


def _fixed_point_log_count() -> Column:
    return rint(log10(col("count") + 1) / LOG_UNIT).cast("long")


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat token array and per-text offsets."""
    words = Words(texts, lower=True)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], END_OF_TEXT)
    return pa.array(tokens), arrays.lengths_to_offsets(words.counts + 1)


def _count_tokens(chunk: pa.RecordBatch) -> dict:
    return dict(
        zip(("token", "count"), _tokens(chunk["text"])[0].value_counts().flatten())
    )


def _look_up(
    chunk: pa.RecordBatch, frequent_tokens: np.ndarray, frequent_log_counts: np.ndarray
) -> dict:
    """Sum the fixed-point log counts of each text's frequent tokens, and list its ``rare`` tokens."""
    tokens, offsets = _tokens(chunk["text"])
    encoded = tokens.dictionary_encode()
    distinct_tokens = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    positions = np.searchsorted(frequent_tokens, distinct_tokens)
    is_frequent = positions < len(frequent_tokens)
    is_frequent[is_frequent] = (
        frequent_tokens[positions[is_frequent]] == distinct_tokens[is_frequent]
    )
    log_counts = np.zeros(len(distinct_tokens), np.int64)
    log_counts[is_frequent] = frequent_log_counts[positions[is_frequent]]
    is_rare = ~is_frequent[codes]
    return {
        "n_tokens": np.diff(offsets),
        "units": arrays.run_sums(log_counts[codes], offsets),
        "rare": arrays.list_column(
            tokens.filter(is_rare), arrays.lengths_to_offsets(is_rare)[offsets]
        ),
    }
