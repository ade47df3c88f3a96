"""Logistic regression on hashed word and character n-grams, with calibrated probabilities.

Features are the relative frequencies of hash buckets, normalized per n-gram type. The margin is thus a sum of
mean weights, so scoring needs no sorting or counting. Executors extract features from a bounded sample of labelled
rows. Most rows are used to fit the weights; the rest are held out for probability calibration (Platt scaling).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64

from citeloom.llm import arrays
from citeloom.llm.batches import map_chunks
from citeloom.llm.frames import deduplicate_by_key
from citeloom.llm.words import Words

# Every nth labelled row is held out for calibration.
CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class NgramFeatures:
    """Case-sensitive feature hashing of word and character n-grams into ``2 ** bits`` buckets.

    Word n-grams of ``pattern_length`` also produce a feature encoding which of their words equal the first,
    regardless of the words themselves. This lets a linear model detect word repetition.
    """

    word_lengths: tuple[int, ...] = (1, 2)
    character_lengths: tuple[int, ...] = (1, 3)
    pattern_length: int = 3
    bits: int = 18

    def buckets(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket index of every occurrence and the per-text offsets, for each n-gram type."""
        patterns = np.ones(len(words), np.uint64)
        for shift in range(1, self.pattern_length):
            patterns = patterns << 1 | (words.hashes == np.roll(words.hashes, -shift))
        word_ngrams = [
            (length, words.window_hashes(length)) for length in self.word_lengths
        ]
        for length, hashes in [
            *word_ngrams,
            (self.pattern_length, arrays.mix64(patterns)),
        ]:
            buckets = hashes[words.window_starts(length)] >> (64 - self.bits)
            yield buckets.view(np.int64), arrays.lengths_to_offsets(
                (words.counts - length + 1).clip(0)
            )

        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_counts = arrays.run_sums(words.starts_character, words.byte_offsets)
        text_ends = np.cumsum(char_counts)
        multiplier = np.uint32(arrays.GOLDEN_GAMMA >> 32)
        for length in self.character_lengths:
            hashes = (code_points + length) * multiplier
            in_bounds = np.ones(len(code_points), bool)
            for shift in range(1, length):
                hashes ^= hashes >> 15
                hashes[:-shift] += code_points[shift:]
                hashes *= multiplier
                in_bounds[text_ends[char_counts >= shift] - shift] = False
            yield hashes[in_bounds] >> (32 - self.bits), arrays.lengths_to_offsets(
                (char_counts - length + 1).clip(0)
            )

    def sparse_rows(self, words: Words) -> dict:
        """Return each text's sparse feature vector as distinct ``buckets`` and their ``values``."""
        keys, values = [], []
        for buckets, offsets in self.buckets(words):
            sizes = np.diff(offsets)
            unique_keys, counts = np.unique(
                arrays.expand_runs(sizes)[0] << self.bits | buckets, return_counts=True
            )
            keys.append(unique_keys)
            values.append(counts / sizes[unique_keys >> self.bits])
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        offsets = np.searchsorted(keys >> self.bits, np.arange(len(words.offsets)))
        return {
            "buckets": arrays.list_column(
                (keys % (1 << self.bits)).astype(np.int32), offsets
            ),
            "values": arrays.list_column(
                np.bincount(inverse, np.concatenate(values)).astype(np.float32), offsets
            ),
        }


@dataclass(frozen=True)
class NgramClassifier:
    """Binary text classifier. ``weights`` and ``bias`` include the calibration and give the log odds of label 1."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        max_rows: int = 3_000,
        features: NgramFeatures = NgramFeatures(),
        penalty: float = 0.01,
    ) -> NgramClassifier:
        """Fit a classifier to the 0/1 column ``label_col`` of ``labels``, using at most ``max_rows`` full documents.

        Rows are sampled by a hash of doc_id, and only their features are collected to the driver.
        Null ids, texts and labels are ignored. Rows are deduplicated by id, keeping the minimum label and text.
        If either class is missing, the model predicts the smoothed class prior, which is 0.5 for an empty sample.
        """
        sample = _labelled_sample(docs, labels, label_col, max_rows)

        def featurize(chunk: pa.RecordBatch) -> dict:
            return features.sparse_rows(Words(chunk["text"])) | {
                "draw": chunk["draw"],
                "label": chunk["label"],
            }

        schema = "draw long, label int, buckets array<int>, values array<float>"
        rows = map_chunks(sample, featurize, schema).toArrow()
        y = rows["label"].to_numpy()
        n_features = 1 << features.bits
        if len(np.unique(y)) < 2:
            return cls(
                features,
                np.zeros(n_features),
                float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))),
            )

        # Sorting by label and taking every nth row gives a stratified sample.
        calibration_mask = (
            np.argsort(np.lexsort((rows["draw"].to_numpy(), y))) % CALIBRATION_STRIDE
            == 0
        )
        train_mask = ~calibration_mask
        if np.bincount(y).min() < CALIBRATION_STRIDE:
            train_mask = calibration_mask = np.ones(len(rows), bool)
        matrix = _SparseMatrix(rows, n_features)
        weights, _ = _fit_logistic(matrix, y, penalty, counted=train_mask)
        slope, bias = _calibrate(
            matrix.times(weights)[calibration_mask], y[calibration_mask]
        )
        return cls(features, weights * slope, bias)

    def probabilities(self, words: Words) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts must be valid UTF-8."""
        margins = self.bias + sum(
            arrays.run_sums(self.weights.take(buckets), offsets, float)
            / np.diff(offsets).clip(1)
            for buckets, offsets in self.features.buckets(words)
        )
        return _sigmoid(margins)


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    valid = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("int").alias("label"))
    )
    candidates = valid.join(texts, "doc_id", "left_semi").withColumn(
        "draw", xxhash64("doc_id")
    )
    sampled = texts.dropna().join(
        broadcast(candidates.orderBy("draw").limit(max_rows)), "doc_id"
    )
    repartitioned = sampled.repartition(max(8, max_rows // 500), "doc_id")
    return deduplicate_by_key(repartitioned, ["doc_id"], col("text")).select(
        "text", "draw", "label"
    )


class _SparseMatrix:
    """Sparse matrix with ``width`` columns, built from per-row ``buckets`` and ``values`` and processed in blocks."""

    def __init__(self, rows: pa.Table, width: int):
        self.width = width
        self._blocks = [
            (
                buckets.flatten().to_numpy(),
                values.flatten().to_numpy(),
                arrays.list_lengths(buckets),
            )
            for buckets, values in rows.select(["buckets", "values"]).to_batches(256)
        ]

    def times(self, vector: np.ndarray) -> np.ndarray:
        products = [
            arrays.run_sums(
                vector.take(columns) * values,
                arrays.lengths_to_offsets(row_lengths),
                float,
            )
            for columns, values, row_lengths in self._blocks
        ]
        return np.concatenate(products)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self.width)
        for columns, values, row_lengths in self._blocks:
            factors, vector = np.split(vector, [len(row_lengths)])
            np.add.at(product, columns, np.repeat(factors, row_lengths) * values)
        return product


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and bias. Targets are smoothed to avoid probabilities of 0 or 1 on separable data."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    margin_matrix = _SparseMatrix(
        pa.table(
            {"buckets": [[0]] * len(margins), "values": margins[:, None].tolist()}
        ),
        1,
    )
    (slope,), bias = _fit_logistic(margin_matrix, targets, penalty=1e-6)
    return slope, bias


def _fit_logistic(
    matrix: _SparseMatrix,
    targets: np.ndarray,
    penalty: float,
    counted: np.ndarray | bool = True,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by minimizing log loss on the ``counted`` rows plus ``penalty / 2 * ||weights||^2``."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = matrix.times(weights) + params[-1]
        residuals = (_sigmoid(margins) - targets) * counted
        loss = (np.logaddexp(0, margins) - targets * margins).sum(
            where=counted
        ) + penalty / 2 * (weights**2).sum()
        return loss, np.append(
            matrix.transposed_times(residuals) + penalty * weights, residuals.sum()
        )

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(matrix.width + 1))
    return solution[:-1], float(solution[-1])


def _minimise_lbfgs(
    objective: Callable, x: np.ndarray, max_iter: int = 100, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimize a convex objective by L-BFGS with backtracking, until the relative improvement is within tolerance."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=5)
    for _ in range(max_iter):
        direction, alphas = gradient.copy(), []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * gradient_delta
        direction *= (
            history[-1][2] / (history[-1][1] ** 2).sum()
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for step, gradient_delta, curvature in history:
            direction += (alphas.pop() - gradient_delta @ direction / curvature) * step

        while (trial := objective(x - direction))[0] > value - 1e-4 * (
            gradient @ direction
        ) + 1e-9:
            direction /= 2
        gradient_delta = trial[1] - gradient
        improvement, (value, gradient), x = value - trial[0], trial, x - direction
        if (curvature := -direction @ gradient_delta) <= 0 or (
            len(history) > 4 and improvement <= tolerance * value
        ):
            break
        history.append((-direction, gradient_delta, curvature))
    return x


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
