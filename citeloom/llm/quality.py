"""Assess document quality with two heuristic rules and a trained classifier, in one pass and without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from citeloom.llm import arrays
from citeloom.llm.batches import map_rows
from citeloom.llm.frames import with_struct_fields
from citeloom.llm.ngram_classifier import NgramClassifier
from citeloom.llm.words import Words

# Symbols that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"

_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, probability double, kept boolean"""


@dataclass(frozen=True)
class QualityRules:
    """Quality filter that keeps documents passing both rules with a classifier score of at least ``min_probability``.

    A document fails the rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them belong to a repeated n-gram of ``repeat_window`` words. Null and empty texts have no words. Invalid
    UTF-8 bytes are read as U+FFFD. Each row is evaluated independently and without truncation, regardless of its id.
    """

    classifier: NgramClassifier
    min_probability: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics and filter results as columns.

        The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
        lines that duplicate an earlier line), ``n_repeat_words`` (including first occurrences), ``base_failed``
        (either rule failed), ``probability`` (classifier score) and ``kept``.
        """
        return with_struct_fields(docs, self._results())

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality filter, preserving the input schema."""
        return docs.filter(self._results()["kept"])

    def _results(self) -> Column:
        return map_rows(
            self._assess_chunk, _RESULT_SCHEMA, make_valid_utf8("text").alias("text")
        )

    def _assess_chunk(self, chunk: pa.RecordBatch) -> dict:
        words = Words(chunk["text"])
        n_repeated = _count_repeated_words(words, self.repeat_window)
        fails_rules = (words.counts < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * words.counts
        )
        probability = self.classifier.probabilities(words)
        is_symbol = np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
        return {
            "n_words": words.counts,
            "word_chars": arrays.run_sums(
                words.in_word & words.starts_character, words.byte_offsets
            ),
            "n_symbols": arrays.run_sums(is_symbol, words.byte_offsets),
            "n_dup_lines": [
                _count_duplicate_lines(text or b"")
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            ],
            "n_repeat_words": n_repeated,
            "base_failed": fails_rules,
            "probability": probability,
            "kept": ~fails_rules & (probability >= self.min_probability),
        }


def _count_repeated_words(words: Words, width: int) -> np.ndarray:
    """Count the words in each text that are covered by a ``width``-word window occurring more than once in it."""
    starts = words.window_starts(width)
    keys = words.window_hashes(width)[starts] + words.texts[starts].view(np.uint64)
    order = np.argsort(keys)
    is_repeat = ~arrays.change_mask(keys[order])
    repeat_starts = starts[order[is_repeat | np.roll(is_repeat, -1)]]
    return arrays.run_sums(
        arrays.range_mask(repeat_starts, repeat_starts + width, len(words)),
        words.offsets,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
