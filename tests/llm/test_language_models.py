from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from citeloom.llm import context_mixing
from citeloom.llm.context_mixing import (
    COUNT_OF_CODE,
    ContextMixingModel,
    ContextConfig,
    Mixer,
    gram_costs,
)
from citeloom.llm.queries import language_model_scores
from citeloom.llm.unigram_model import UnigramModel
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase_words,
    generate_text,
    read_sample_rows,
)
from tests.support import measure_disk_bytes, rows_of, sample_folder


def reference_unigram_scores(train_texts, rows):
    counts = Counter(
        token
        for text in train_texts
        for token in [*tokenize_lowercase_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in sorted(rows):
        token_counts = [
            counts[token] for token in [*tokenize_lowercase_words(text), None]
        ]
        score = sum(math.log10((count + 1) / denominator) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            score, rel=1e-9
        )


def extract_bit_contexts(text, orders):
    """Yield each modelled bit, the earlier bits of its byte with a leading 1, and the preceding bytes for each order."""
    stream = (
        "\n" * orders[-1]
        + "".join(f"{word} " for word in tokenize_lowercase_words(text))
        + "\n"
    ).encode()
    for i in range(orders[-1], len(stream)):
        for partial_byte in ((stream[i] | 256) >> shift for shift in range(8)):
            yield partial_byte & 1, partial_byte >> 1, [
                stream[i - order : i] for order in orders
            ]


def reference_context_mixing_scores(model, train_texts, texts):
    orders, counts = model.contexts.orders, Counter()
    for text in train_texts:
        for bit, prefix, histories in extract_bit_contexts(text, orders):
            counts.update((history, prefix, bit) for history in histories)
    codes = Counter(
        {
            key: int(np.abs(COUNT_OF_CODE - count).argmin())
            for key, count in counts.items()
        }
    )
    mixer = Mixer(len(orders), model.parameters)
    for text in texts:
        bits, prefixes, histories = zip(*extract_bit_contexts(text, orders))
        states = [
            [
                codes[history, prefix, 1] << 8 | codes[history, prefix, 0]
                for history in histories_by_order
            ]
            for prefix, histories_by_order in zip(prefixes, histories)
        ]
        logits = mixer.predict(np.array(states).T, np.array(prefixes))
        yield -np.logaddexp(0, logits * (1 - 2 * np.array(bits))).sum() / math.log(10)


def bits_per_byte(spark, model, texts):
    scored_df = model.score(documents(spark, enumerate(texts)))
    return scored_df.selectExpr("sum(bits_per_byte * n_bytes) / sum(n_bytes)").first()[
        0
    ]


@pytest.fixture(scope="module")
def corpus():
    texts = list(
        dict.fromkeys(text for (text,) in read_sample_rows("documents", "text"))
    )
    return texts[100:], texts[:100]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return ContextMixingModel.fit(
        documents(spark, enumerate(corpus[0])), ContextConfig(table_bits=22)
    )


@pytest.mark.parametrize("broadcast", [1, 100, 10**6])
def test_unigram_scores_are_independent_of_broadcast_size(
    spark, as_if_large, broadcast
):
    train_texts = EDGE_CASE_TEXTS * 2 + [
        generate_text(seed, 50, vocabulary=300) for seed in range(20)
    ]
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [
                generate_text(seed, 50, vocabulary=600).upper()
                for seed in range(10, 30)
            ]
        )
    )
    scored_df = UnigramModel.fit(documents(spark, enumerate(train_texts))).score(
        documents(spark, rows), broadcast
    )
    assert rows_of(scored_df) == list(reference_unigram_scores(train_texts, rows))


def test_grams_encode_normalised_bytes_with_history():
    grams, offsets = ContextConfig(orders=(1, 3)).grams(pa.array(EDGE_CASE_TEXTS))
    for text, start, end in zip(EDGE_CASE_TEXTS, offsets, offsets[1:]):
        stream = (
            "\n" * 3
            + "".join(f"{word} " for word in tokenize_lowercase_words(text))
            + "\n"
        ).encode()
        expected = [
            int.from_bytes(stream[i : i + 4], "little") << 32
            for i in range(len(stream) - 3)
        ]
        assert grams[start:end].tolist() == expected


@pytest.mark.parametrize("history", [b" the ", b"\n\n\n\n\n", b"qzqzq"])
def test_next_byte_probabilities_sum_to_one(model, history):
    grams = np.array(
        [
            int.from_bytes(history + bytes([byte]), "little") << 16
            for byte in range(256)
        ],
        np.uint64,
    )
    costs = gram_costs(model.contexts, model.table.value, model.parameters, grams)
    assert np.exp(-costs).sum() == pytest.approx(1, 1e-5)


def test_model_outperforms_uniform_weights_and_zlib_on_held_out_text(
    spark, model, corpus
):
    held_out_texts = corpus[1]
    trained_bpb = bits_per_byte(spark, model, held_out_texts)
    assert (
        trained_bpb
        < bits_per_byte(
            spark, replace(model, parameters=Mixer(5).parameters), held_out_texts
        )
        - 0.1
    )
    stream = " ".join(
        word for text in held_out_texts for word in tokenize_lowercase_words(text)
    ).encode()
    assert trained_bpb < 8 * len(zlib.compress(stream, 9)) / len(stream)
    # Synthetic noise: the same characters in a random order.
    shuffled_texts = [
        "".join(random.Random(0).sample(text, len(text))) for text in held_out_texts
    ]
    assert bits_per_byte(spark, model, shuffled_texts) > 2 * trained_bpb


def test_training_and_scoring_are_independent_of_partitioning(spark, model, corpus):
    retrained_model = ContextMixingModel.fit(
        documents(spark, enumerate(corpus[0][::-1])).repartition(7), model.contexts
    )
    docs_df = documents(spark, enumerate(corpus[1] + EDGE_CASE_TEXTS))
    expected = dict(rows_of(model.score(docs_df), "doc_id", "score"))
    assert dict(
        rows_of(retrained_model.score(docs_df.repartition(5)), "doc_id", "score")
    ) == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(("orders", "few_bits"), [((1, 2, 3, 4, 5), 15), ((0, 7), 0)])
def test_context_counts_do_not_collide_regardless_of_broadcast_size(
    spark, as_if_large, monkeypatch, corpus, orders, few_bits
):
    monkeypatch.setattr(context_mixing, "STREAM_GRAMS", 3_000)
    train_texts = [text[:400] for text in corpus[0][:30] if text] + EDGE_CASE_TEXTS
    texts = (
        train_texts[:3] * 2
        + [text[:400] for text in corpus[1][:10] if text]
        + EDGE_CASE_TEXTS
        + ["žžž ÿÿÿÿ 語語語"]
    )
    docs_df = documents(spark, enumerate(texts))
    results = []
    for table_bits in (few_bits, 24):
        fitted_model = ContextMixingModel.fit(
            documents(spark, enumerate(train_texts)), ContextConfig(orders, table_bits)
        )
        results.append(
            [
                score
                for _, score in rows_of(fitted_model.score(docs_df), "doc_id", "score")
            ]
        )
        assert results[-1] == pytest.approx(
            [*reference_context_mixing_scores(fitted_model, train_texts, texts)],
            rel=1e-5,
        )
        assert (fitted_model.overflow is not None) == (table_bits == few_bits)
        assert (
            sum(states.size for _, states in fitted_model.table.value)
            <= 1 << table_bits
        )
    assert results[0] == results[1]


def test_empty_training_set_yields_uniform_bit_probabilities(spark):
    untrained_model = ContextMixingModel.fit(
        documents(spark, []), ContextConfig(orders=(0, 7), table_bits=15)
    )
    assert bits_per_byte(spark, untrained_model, EDGE_CASE_TEXTS) == pytest.approx(8)


def test_language_model_scores_on_sample_data(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    result = sorted(language_model_scores(spark, sample_folder("sf0.01")).collect())
    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in result
    ]
    assert unigram_scores == [*reference_unigram_scores(train_texts, rows)]
    assert {row.doc_id for row in result if row.held_out} == held_out_ids
    assert {row.train_tokens for row in result} == {
        sum(len(tokenize_lowercase_words(text)) + 1 for text in train_texts)
    }
    assert all(-math.inf < row.score < 0 for row in result)


def test_query_does_not_persist_or_shuffle_text_on_table_overflow(
    spark, as_if_large, monkeypatch, tmp_path
):
    # Synthetic data: long texts with few distinct contexts, plus some whose contexts are too rare for the table.
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc", k=20_000)) for _ in range(300)]
    texts += [rng.randbytes(150).hex() for _ in range(6)]
    documents(spark, enumerate(texts)).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original_fit = ContextMixingModel.fit

    def fit_with_small_table(docs_df):
        fitted_model = original_fit(docs_df, ContextConfig(table_bits=15))
        assert fitted_model.overflow is not None
        return fitted_model

    monkeypatch.setattr(ContextMixingModel, "fit", fit_with_small_table)
    assert (
        0
        < measure_disk_bytes(spark, lambda: language_model_scores(spark, str(tmp_path)))
        < sum(map(len, texts)) / 3
    )


def test_query_scores_each_row_by_text_with_duplicate_or_null_ids(spark, tmp_path):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d e f"),
        (None, "a b"),
        (None, None),
        (2, None),
        (3, "c d e f"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = rows_of(
        language_model_scores(spark, str(tmp_path)), "doc_id", "n_tokens", "score"
    )
    assert [row[:2] for row in result] == [
        (None, 1),
        (None, 3),
        (1, 3),
        (1, 3),
        (1, 5),
        (2, 1),
        (3, 5),
    ]
    assert len({row[1:] for row in result}) == len({row[2] for row in result}) == 3
