from __future__ import annotations

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from citeloom.llm.queries import read_table
from citeloom.sources.scratch import save
from tests.llm.test_byte_bpe import theirs
from tests.llm.test_jaccard_join import brute_force_components
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.texts import read_sample_rows, tokenize_words
from tests.support import rows_of, sample_folder


def test_each_stage_processes_previous_stage_output(spark):
    data_dir = sample_folder("sf0.01")
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(save(stage(spark, stage_dfs[-1], data_dir)))
    raw, filtered, line_deduped, near_deduped, mixed = (
        rows_of(df, "doc_id", "text") for df in stage_dfs[:-1]
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    confusion_matrix = Counter(
        (quality, doc_id in dict(filtered))
        for doc_id, quality in read_sample_rows("labels", "doc_id", "quality")
    )
    assert (
        set(filtered) < set(raw)
        and confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
        and confusion_matrix[1, False] < 0.15 * confusion_matrix[1, True]
    )

    expected_line_dedup = reference_line_dedup(filtered, 3)
    assert (
        line_deduped
        == [
            (doc_id, text)
            for doc_id, _, _, text in expected_line_dedup
            if tokenize_words(text)
        ]
        != filtered
    )
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()

    representative_ids = {
        component_id
        for _, _, component_id in brute_force_components(line_deduped, 5, 80)
    }
    assert (
        near_deduped
        == [row for row in line_deduped if row[0] in representative_ids]
        != line_deduped
    )

    n_words_before, n_words_after = (
        sum(len(tokenize_words(text)) for _, text in rows)
        for rows in (near_deduped, mixed)
    )
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.03)

    encoded = rows_of(stage_dfs[-1], "doc_id", "token_ids", "round_trips")
    assert encoded == [
        (doc_id, theirs().encode_ordinary(text), True) for doc_id, text in mixed
    ]


def test_pipeline_handles_empty_documents_table(spark, tmp_path):
    sample_path = f"{sample_folder('sf0.001')}/documents.parquet"
    pq.write_table(
        pa.Table.from_pylist([], pq.read_schema(sample_path)),
        tmp_path / "documents.parquet",
    )
    shutil.copyfile(
        f"{sample_folder('sf0.001')}/labels.parquet", tmp_path / "labels.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and {"doc_id", "token_ids", "n_tokens"} < set(
        result_df.columns
    )
