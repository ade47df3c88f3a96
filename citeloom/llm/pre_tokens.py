"""Split texts into pre-tokens for byte-level BPE. Merges never cross pre-token boundaries."""

from __future__ import annotations

import sys
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from citeloom.llm import arrays

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_SIGN, _LETTER, _DIGIT, _WHITE = range(4)


def split(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``pattern`` as a binary array, with per-text offsets. Null texts have no matches.

    Matches of :data:`SPLIT_PATTERN` are runs of a single character class, so they are found in a vectorized
    pass over all texts and share the input buffer.
    """
    if pattern != SPLIT_PATTERN:
        matches = [
            [match[0] for match in regex.finditer(pattern, text or "")]
            for text in texts.to_pylist()
        ]
        return pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ), arrays.lengths_to_offsets(list(map(len, matches)))
    data, byte_offsets = arrays.to_byte_buffers(texts)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    token_starts = char_starts[
        _match_starts(code_points, np.searchsorted(char_starts, byte_offsets))
    ]
    return arrays.binary_column(
        data, np.append(token_starts, len(data))
    ), np.searchsorted(token_starts, byte_offsets)


def _match_starts(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that start a match of :data:`SPLIT_PATTERN`."""
    classes = _character_classes().take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_match_start = is_text_start.copy()
    is_match_start[1:-1] |= classes[1:] != classes[:-1]

    # Split the last whitespace character before a word from its run. A plain space becomes the word's prefix.
    precedes_word = (
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_start[1:-1]
    )
    is_match_start[:-2] |= precedes_word
    is_match_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_match_start[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            candidates = candidates[~is_text_start[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == letter]
        (
            is_match_start[candidates + 1],
            is_match_start[candidates + len(contraction)],
        ) = (False, True)
    return is_match_start[:-1]


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _DIGIT: r"\p{N}+",
        _WHITE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes
