from __future__ import annotations

import base64
import os
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm.byte_bpe import PerfectHash, Tokenizer, decode, encode, merge_bytes
from citeloom.llm.pre_tokens import SPLIT_PATTERN
from citeloom.llm.queries import VOCABULARY_FILE, token_round_trip
from citeloom.sources.literals import create_local_df
from tests.llm.texts import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import rows_of, sample_folder

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@cache
def ours() -> Tokenizer:
    return Tokenizer.from_file(VOCABULARY_FILE)


@cache
def theirs() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "check", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


TEXT_FRAGMENT_STRATEGY = st.text(
    st.characters(max_codepoint=0x7FF), max_size=8
) | st.sampled_from(
    [
        "'s",
        "'ll",
        "'S",
        " the",
        "  ",
        "\n\n",
        "2024",
        "漢字",
        "😀",
        "　",
        "<|endoftext|>",
        *EDGE_CASE_TEXTS[1:],
    ]
)


@settings(deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENT_STRATEGY, max_size=8).map("".join), max_size=5))
def test_token_ids_match_tiktoken_and_round_trip(texts):
    ids = ours().encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [theirs().encode_ordinary(text) for text in texts]
    assert ours().decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("size", [1, 2, 3, 256, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    hashes = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    assert sorted(PerfectHash(hashes).slots(hashes)) == list(range(size))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    ranks = BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258}
    assert merge_bytes(b"abc", ranks) == [97, 256] and merge_bytes(b"aaa", ranks) == [
        258,
        97,
    ]


def test_matches_whole_pre_token_unreachable_by_merges():
    assert Tokenizer(BYTE_VOCAB | {b"xyz": 300}).encode(
        pa.array(["xyz", "xyzx"])
    ).to_pylist() == [[300], [*b"xyzx"]]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer({b"a": 0})


def test_dataframe_encode_decode_round_trip(spark):
    decoded = decode(
        encode(documents(spark, enumerate(EDGE_CASE_TEXTS)), ours()), ours()
    )
    assert rows_of(decoded, "doc_id", "decoded") == [
        (doc_id, (text or "").encode()) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_id_lists = [None, [97, None], [-1], [280], [10**6], [], [97, 300]]
    df = create_local_df(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = rows_of(
        decode(df, Tokenizer(BYTE_VOCAB | {b"xyz": 300})), "doc_id", "decoded"
    )
    assert [text for _, text in decoded] == [None] * 5 + [b"", b"axyz"]


def test_token_round_trip_matches_tiktoken_on_sample_data(spark):
    def build_expected_row(doc_id, text):
        ids = theirs().encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = sorted(
        build_expected_row(*row)
        for row in read_sample_rows("documents", "doc_id", "text")
    )
    assert rows_of(token_round_trip(spark, sample_folder("sf0.01"))) == expected
