from __future__ import annotations

from hashlib import sha256

import pytest

from citeloom.llm.queries import repeated_passages
from citeloom.llm.substring_dedup import remove_repeats
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_sample_rows,
    tokenize_words,
)
from tests.support import rows_of, sample_folder


def reference_substring_dedup(rows, width):
    """Yield the expected (doc_id, n_words, n_removed, remaining text) by indexing every word n-gram."""
    tokenized_docs = [(doc_id, tokenize_words(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for i in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(tuple(words[i : i + width]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - width + 1) if doc_id is not None else ()
        removed = {
            i + j
            for i in starts
            if first_doc_by_ngram[tuple(words[i : i + width])] < doc_id
            for j in range(width)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(("width", "anchor"), [(13, 5), (6, 2), (4, 4)])
def test_matches_reference_implementation(spark, width, anchor):
    passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(seed, 80, vocabulary=2) for seed in range(30)),
        *(apply_random_edits(passage, seed, seed % 5) for seed in range(40)),
        *(
            f"{generate_text(seed + 50, seed)} {passage[: 40 + 9 * seed]} {generate_text(seed + 99, 3)}"
            for seed in range(20)
        ),
    ]
    rows = [(i * 37 % 211 - 50, text) for i, text in enumerate(texts)]
    rows += [
        *rows[50:55],
        (None, passage),
        (None, None),
        (rows[60][0], generate_text(7, 40) + " " + passage),
    ]
    result = remove_repeats(documents(spark, rows), width, anchor).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(tokenize_words(row.text)))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, width))


def test_detects_repeat_absent_from_first_document_with_same_anchor(spark):
    words = generate_text(3, 13).split()
    rows = enumerate(
        map(" ".join, [[*words[:12], "x"], ["x", *words[1:]], words, words]), start=1
    )
    assert rows_of(remove_repeats(documents(spark, rows)), "doc_id", "n_removed") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 13),
    ]


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "d e f"),
        (3, " x\n\na b  c d e f\ty\tz b c d "),
        (4, None),
        (5, "p q r p q r"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeats(
            documents(spark, rows), min_words=3, anchor_words=2
        ).collect()
    }
    assert result[3].text == " x\n\ny\tz " and result[3].repeats == [(1, 7), (9, 12)]
    assert result[4].text is None and result[5].text == "p q r p q r"


def test_repeated_passages_matches_reference_on_sample_data(spark):
    expected = reference_substring_dedup(
        read_sample_rows("documents", "doc_id", "text"), 13
    )
    result_df = repeated_passages(spark, sample_folder("sf0.01"))
    assert rows_of(
        result_df, "doc_id", "n_words", "n_removed", "kept_sha256"
    ) == sort_rows(
        (*id_and_counts, sha256(deduped_text.encode()).hexdigest())
        for *id_and_counts, deduped_text in expected
    )
