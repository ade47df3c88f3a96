"""Whitespace tokenization, as SQL expressions and as array operations on a chunk of documents within a task."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from citeloom.llm.arrays import GOLDEN_GAMMA, to_byte_buffers, mix64, hash_slices

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in the text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim the text. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), WHITE_SPACE, " "))


class Words:
    """The words in a batch of texts, indexed consecutively across texts. ``lower`` enables ASCII lowercasing.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.byte_offsets = to_byte_buffers(texts)
        self.data = data | (data - ord("A") < 26) * np.uint8(32) if lower else data
        self.in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def starts_character(self) -> np.ndarray:
        """Boolean mask of the bytes that start a UTF-8 code point."""
        return self.data & 0xC0 != 0x80

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        end_text_idx = self.texts[width - 1 :]
        return np.flatnonzero(self.texts[: len(end_text_idx)] == end_text_idx)

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word window starting at each word. Only hashes at :meth:`window_starts` are valid."""
        hashes = self.hashes.copy()
        for shift in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes[:-shift] += self.hashes[shift:]
        return mix64(hashes)
