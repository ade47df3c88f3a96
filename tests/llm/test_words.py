from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from citeloom.llm.batches import iter_chunks
from citeloom.llm.words import Words, normalize_whitespace, word_count
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase_words,
    tokenize_words,
)
from tests.support import rows_of

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("aAZ@[é😀\x00\x08\x0e \t\n\r", max_size=40)
    | st.sampled_from(EDGE_CASE_TEXTS)
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_regex_tokenizer(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [word for text in texts for word in tokenize_lowercase_words(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes)))
    )


def test_windows_respect_document_boundaries_and_word_order():
    words = Words(pa.array(["a b a", "b", "a b"]))
    starts = words.window_starts(2)
    first_hash, swapped_hash, repeated_hash = words.window_hashes(2)[starts]
    assert starts.tolist() == [0, 1, 4] and first_hash == repeated_hash != swapped_hash


def test_similar_long_words_have_no_hash_collisions():
    words = Words(
        pa.array(
            [
                f"{left:08d}{right:08d}{left:08d}"
                for left in range(300)
                for right in range(300)
            ]
        )
    )
    assert len(np.unique(words.hashes)) == 90_000


def test_iter_chunks_preserves_rows_and_order():
    texts = ["x" * size for size in (4, 0, 50, 3, 3, 3, 3, 3, 3)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(chunks, []) == texts and len(chunks) > 2


def test_sql_expressions_match_regex_tokenizer(spark):
    result_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", word_count(col("text")), normalize_whitespace(col("text"))
    )
    assert rows_of(result_df) == [
        (i, len(tokenize_words(text)), " ".join(tokenize_words(text)))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
