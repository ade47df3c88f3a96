"""Byte-level BPE encoding and decoding with a pretrained vocabulary, without a shuffle.

Each text is split into pre-tokens by a regex. The distinct pre-tokens of a batch go through a vectorized lookup in
a minimal perfect hash of the vocabulary, which resolves those that match a single token. The rest are merged from
their bytes, lowest rank first, using a heap over a linked list, which is O(n log n) even for long pre-tokens.
The fixed-size vocabulary is broadcast, so each Python worker reuses its merge cache across tasks.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from citeloom.llm import arrays
from citeloom.llm.batches import map_rows
from citeloom.llm.frames import with_struct_fields
from citeloom.llm.pre_tokens import SPLIT_PATTERN, split

# Limits of each Python worker's merge cache: the number of pre-tokens, and the length of each in bytes.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_LENGTH = 32


class PerfectHash:
    """Minimal perfect hash (hash and displace) that maps n distinct 64-bit hashes to slots 0 to n - 1.

    Hashes are grouped into buckets. Each bucket, largest first, gets a seed that maps its hashes to free slots.
    A singleton bucket stores its slot directly, encoded as a negative seed. Unknown hashes map to arbitrary slots.
    """

    def __init__(self, hashes: np.ndarray):
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("the hashes are not distinct")
        size = len(hashes)
        self._seeds = np.zeros(size, np.int64)
        buckets = self._bucket(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_free = np.ones(size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            seeds = count(1)
            while len(pending):
                self._seeds[buckets[pending]] = next(seeds)
                slots = self.slots(hashes[pending])
                collisions = ~is_free[slots] | (np.bincount(slots)[slots] > 1)
                failed = np.isin(buckets[pending], buckets[pending[collisions]])
                is_free[slots[~failed]] = False
                pending = pending[failed]
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self._seeds[self._bucket(hashes)]
        return np.where(
            seeds < 0,
            ~seeds,
            self._bucket(arrays.mix64(hashes + seeds.view(np.uint64))),
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._seeds))).view(np.int64)


class Tokenizer:
    """Byte-level BPE tokenizer, defined by a mapping of token bytes to ranks and a pre-tokenization pattern.

    Ranks serve as token ids. Special tokens are not supported: their names are encoded as ordinary text.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        id_to_token = {rank: token for token, rank in ranks.items()}
        if len(id_to_token) < len(ranks) or min(id_to_token) < 0:
            raise ValueError("ranks must be distinct and not negative")
        self._ranks = dict(ranks)
        self._pattern = pattern
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        hashes = _hash_pieces(pa.array(list(ranks), pa.binary()))
        self._table = PerfectHash(hashes)
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._table.slots(hashes)] = list(ranks.values())
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def from_file(
        cls, filename: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a ``.tiktoken`` file (one Base64 token and rank per line) from ``folder``, by default $TOKENIZER_DIR."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, piece_offsets = split(texts, self._pattern)
        dict_encoded = pieces.dictionary_encode()
        ids_per_piece = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return arrays.list_column(
            ids_per_piece.values, ids_per_piece.offsets.to_numpy()[piece_offsets]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().cast(pa.int64())
        offsets = arrays.lengths_to_offsets(arrays.list_lengths(ids))
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(arrays.list_column(tokens, offsets), b""),
            None,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        candidate_ids = self._id_in_slot[self._table.slots(_hash_pieces(pieces))]
        is_token = pc.equal(self._tokens.take(candidate_ids), pieces).to_numpy(
            zero_copy_only=False
        )
        misses = pieces.filter(~is_token).to_numpy(zero_copy_only=False)
        get_cached = self._remembered.get
        merged = [
            get_cached(piece) or self._merge_and_remember(piece) for piece in misses
        ]

        lengths = np.ones(len(pieces), np.int64)
        lengths[~is_token] = (
            np.fromiter(map(len, merged), np.int64) // candidate_ids.itemsize
        )
        ids = np.repeat(candidate_ids, lengths)
        ids[np.repeat(~is_token, lengths)] = np.frombuffer(b"".join(merged), np.int32)
        return arrays.list_column(ids, arrays.lengths_to_offsets(lengths))

    def _merge_and_remember(self, piece: bytes) -> bytes:
        packed_ids = array("i", merge_bytes(piece, self._ranks)).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self._remembered) >= MAX_CACHED_PIECES:
                self._remembered.clear()
            self._remembered[piece] = packed_ids
        return packed_ids


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token by repeatedly merging the lowest-ranked adjacent pair, taking the leftmost on ties.

    Parts form a linked list indexed by start offset. Each heap entry holds the byte range of an adjacent pair.
    If either part has since changed, the stale entry no longer spans exactly two parts and is skipped.
    """
    size, get_rank = len(piece), ranks.get
    sentinel = size + 1
    next_start = [*range(1, sentinel), sentinel, sentinel]
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, sentinel, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def encode(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. With ``round_trip``, also decode the ids into ``decoded`` in the same pass.

    Null or empty text yields no tokens. Invalid UTF-8 is replaced with U+FFFD. Each row is encoded
    independently and without truncation, regardless of its id.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        ids = broadcast_tokenizer.value.encode(chunk["text"])
        decoded = broadcast_tokenizer.value.decode(ids) if round_trip else None
        return {
            "token_ids": ids,
            "n_tokens": arrays.list_lengths(ids),
            "decoded": decoded,
        }

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return with_struct_fields(
        docs, map_rows(encode_chunk, schema, make_valid_utf8("text").alias("text"))
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, null if the list is null or has a null or unknown id."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_chunk(chunk: pa.RecordBatch) -> dict:
        return {"decoded": broadcast_tokenizer.value.decode(chunk["token_ids"])}

    return with_struct_fields(df, map_rows(decode_chunk, "decoded binary", "token_ids"))


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    data, offsets = arrays.to_byte_buffers(pieces)
    return arrays.hash_slices(data, offsets[:-1], np.diff(offsets))
