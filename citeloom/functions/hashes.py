"""The XXH64 hash for NumPy arrays, with the values that the SQL function of that name gives."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks get this module's helpers with their function, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_SEED = 42


def xxhash64(numbers: np.ndarray, label: str | None = None) -> np.ndarray:
    """``xxhash64(number, label)`` for each 64-bit integer. The label has under 32 bytes."""
    start = np.full(len(numbers), _SEED + _P5 + 8, np.uint64)
    hashes = _avalanche(_mix_word(start, numbers.astype(np.uint64)))
    if label is not None:
        rest = label.encode()
        if len(rest) >= 32:
            raise ValueError("the label must have under 32 bytes")
        hashes += _P5 + len(rest)
        while len(rest) >= 8:
            hashes = _mix_word(hashes, np.frombuffer(rest[:8], "<u8"))
            rest = rest[8:]
        if len(rest) >= 4:
            half = np.frombuffer(rest[:4], "<u4").astype(np.uint64)
            hashes = _rotate_left(hashes ^ half * _P1, 23) * _P2 + _P3
            rest = rest[4:]
        for byte in rest:
            hashes = _rotate_left(hashes ^ byte * _P5 % 2**64, 11) * _P1
        hashes = _avalanche(hashes)
    return hashes.view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _mix_word(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return _rotate_left(hashes ^ _rotate_left(words * _P2, 31) * _P1, 27) * _P1 + _P4


def _avalanche(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32
