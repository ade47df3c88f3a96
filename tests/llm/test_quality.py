from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from citeloom.llm.ngram_classifier import NgramClassifier, NgramFeatures
from citeloom.llm.quality import QualityRules
from citeloom.llm.queries import quality_verdicts, read_table
from citeloom.llm.words import Words
from citeloom.sources.literals import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    tokenize_words,
)
from tests.support import rows_of, sample_folder

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_CLASSIFIER = NgramClassifier(NgramFeatures(bits=8), np.zeros(256), 0.0)


def reference_quality_metrics(doc_id, text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_metrics_and_rules_match_reference_on_edge_cases(spark):
    boundary_texts = [
        f"a b c d e {generate_text(1, n_filler_words)} a b c d e"
        for n_filler_words in (39, 40)
    ]
    line_and_symbol_texts = [
        "x\nx\n \n \n\nx \nx\r\n \n \n\x1c\n\x1c",
        "#1 <b> 5% a|b *&$",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *line_and_symbol_texts,
        generate_text(2, 9),
        generate_text(2, 10),
        generate_text(2, 10),
        generate_text(3, 99, vocabulary=3),
    ]
    assessed_df = QualityRules(NEUTRAL_CLASSIFIER).assess(
        documents(spark, enumerate(texts))
    )
    expected = [reference_quality_metrics(*row) for row in enumerate(texts)]
    assert rows_of(assessed_df, *METRIC_COLUMNS, "kept") == [
        (*row, not row[-1]) for row in expected
    ]


def test_batch_scoring_matches_per_text_training_features():
    features = NgramFeatures(character_lengths=(1, 2, 4), bits=10)
    classifier = NgramClassifier(
        features, np.random.default_rng(0).normal(size=1_024), 0.25
    )
    for text, probability in zip(
        EDGE_CASE_TEXTS, classifier.probabilities(Words(pa.array(EDGE_CASE_TEXTS)))
    ):
        row = features.sparse_rows(Words(pa.array([text], pa.string())))
        margin = (
            classifier.weights[row["buckets"].flatten().to_numpy()]
            @ row["values"].flatten().to_numpy()
            + 0.25
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    docs_df, labels_df = (
        read_table(spark, sample_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    classifier = NgramClassifier.fit(
        docs_df, labels_df.filter("doc_id % 2 = 0"), "quality", max_rows=1_500
    )
    held_out = docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").toArrow()
    y_prob = classifier.probabilities(Words(held_out["text"].combine_chunks()))
    y_true = held_out["quality"].to_numpy()
    assert (y_prob[y_true == 1] >= 0.5).mean() > 0.99 and (
        y_prob[y_true == 0] < 0.5
    ).mean() > 0.9
    assert (
        y_prob.mean() == pytest.approx(y_true.mean(), abs=0.02)
        and ((y_prob - y_true) ** 2).mean() < 0.02
    )


@pytest.mark.parametrize(
    ("labels", "share"),
    [
        ([], 0.5),
        ([(None, 0), (0, None), (99, 0), (1, 1), (1, 1)], 2 / 3),
        ([(0, 0), (0, 1)], 1 / 3),
    ],
)
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    classifier = NgramClassifier.fit(
        documents(spark, enumerate("abc")), create_labels_df(spark, labels), "quality"
    )
    assert classifier.probabilities(Words(pa.array(EDGE_CASE_TEXTS))) == pytest.approx(
        share
    )


def test_filters_with_one_training_example_per_class(spark):
    # The second text is synthetic spam.
    rows = [
        (0, generate_text(0, 30)),
        (1, " ".join(f"WIN{i}$$$" for i in range(30))),
        (2, generate_text(2, 30)),
        (3, None),
    ]
    classifier = NgramClassifier.fit(
        documents(spark, rows),
        create_labels_df(spark, [(0, 1), (1, 0), (3, 1)]),
        "quality",
    )
    assert rows_of(QualityRules(classifier).filter(documents(spark, rows))) == [
        rows[0],
        rows[2],
    ]


def test_quality_verdicts_on_sample_data(spark):
    expected = sorted(
        reference_quality_metrics(*row)
        for row in read_sample_rows("documents", "doc_id", "text")
    )
    result = rows_of(
        quality_verdicts(spark, sample_folder("sf0.01")), *METRIC_COLUMNS, "kept"
    )
    assert [row[:-1] for row in result] == expected and not any(
        failed and kept for *_, failed, kept in result
    )
