from __future__ import annotations

from itertools import pairwise, product

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm.pre_tokens import SPLIT_PATTERN, split


def run_pre_tokenizer(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> list[list[str]]:
    pre_tokens, offsets = split(texts, pattern)
    decoded = pre_tokens.cast(pa.string()).to_pylist()
    return [decoded[start:end] for start, end in pairwise(offsets)]


def reference_pre_tokens(texts: list[str | None]) -> list[list[str]]:
    pattern = regex.compile(SPLIT_PATTERN)
    return [pattern.findall(text or "") for text in texts]


def test_split_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'sl é1.\n", repeat=length)
    ]
    assert run_pre_tokenizer(pa.array(texts)) == reference_pre_tokens(texts)


TEXT_FRAGMENT_STRATEGY = st.characters(codec="utf-8") | st.sampled_from(
    [*"' \t\x1c\x85\xa0﻿²", "re", "ve", "t", "m", "d", "S"]
)


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(TEXT_FRAGMENT_STRATEGY).map("".join)))
def test_split_matches_regex_on_sliced_arrow_arrays(texts):
    assert run_pre_tokenizer(
        pa.array(["é '", *texts, "s"], pa.string())[1:-1]
    ) == reference_pre_tokens(texts)


def test_matches_do_not_cross_text_boundaries():
    texts = ["we'", "ll", "we'l", "l", "a  ", "b"]
    assert run_pre_tokenizer(pa.array(texts)) == [
        ["we", "'"],
        ["ll"],
        ["we", "'", "l"],
        ["l"],
        ["a", "  "],
        ["b"],
    ]


def test_custom_pattern_with_capture_groups_returns_full_matches():
    assert run_pre_tokenizer(pa.array(["12345 a", None]), r"(\d){1,3}|\D+") == [
        ["123", "45", " a"],
        [],
    ]
