"""Test every operator and pipeline stage with empty tables, edge-case rows and passthrough columns."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from citeloom.llm import byte_bpe
from citeloom.llm.context_mixing import ContextMixingModel, ContextConfig
from citeloom.llm.html_extraction import extract_text
from citeloom.llm.line_dedup import remove_repeated_lines
from citeloom.llm.quality import QualityRules
from citeloom.llm.queries import CURRICULUM
from citeloom.llm.sharding import ShardTree, assign_shards
from citeloom.llm.substring_dedup import remove_repeats
from citeloom.llm.unigram_model import UnigramModel
from citeloom.sources.scratch import save
from tests.llm.test_byte_bpe import BYTE_VOCAB
from tests.llm.test_quality import NEUTRAL_CLASSIFIER
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sample_folder

# Column names that could collide with the operators' internal columns, or that need quoting.
PASSTHROUGH_COLUMNS = """result Result_ finding version turn running running_group group part amount before lines covered
    count is_first unigram_row copy_epoch hidden_5 set_id start a.b `quoted`""".split()

# Output column names. An operator overwrites the ones it produces, while a stage leaves them unchanged.
RESULT_COLUMNS = "n_words kept n_lines n_removed_lines size position epoch component_id shard score n_tokens".split()

OPERATORS = {
    "substring_dedup": remove_repeats,
    "line_dedup": remove_repeated_lines,
    "byte_bpe": lambda df: byte_bpe.encode(df, byte_bpe.Tokenizer(BYTE_VOCAB)),
    "mixing": CURRICULUM.place,
    "html_extraction": lambda df: extract_text(df.withColumn("html", col("text"))),
    "sharding": lambda df: assign_shards(df, ShardTree.filled(3)),
    "context_mixing": lambda df: ContextMixingModel.fit(
        df, ContextConfig(table_bits=16)
    ).score(df),
    "unigrams": lambda df: UnigramModel.fit(df).score(df),
    "quality": QualityRules(NEUTRAL_CLASSIFIER).assess,
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = generate_text(0, 60_000).replace("0 ", "0\n")
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " more"]
    rows = [(i, text, None if i % 3 else "web", None) for i, text in enumerate(texts)]
    rows += [*rows[3:6], (None, "no id", "web", 5), (None,) * 4]
    docs_df = documents(spark, rows, ", source string, n_chars long")
    # One text is deliberately corrupted with invalid UTF-8 bytes.
    corrupted_df = spark.sql(
        "SELECT 99L, concat('bad ', CAST(X'FF80C3' AS string), ' bytes'), 'web', 0L"
    )
    return save(
        docs_df.union(corrupted_df).select(
            "*",
            *(lit(name).alias(name) for name in PASSTHROUGH_COLUMNS + RESULT_COLUMNS),
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_row_count_and_passthrough_columns(odd_docs, name):
    result_df = OPERATORS[name](odd_docs)
    empty_result_df = OPERATORS[name](save(odd_docs.limit(0)))
    arrow_table = result_df.toArrow()
    assert arrow_table.num_rows == odd_docs.count() and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    assert all(
        set(arrow_table[column].to_pylist()) == {column}
        for column in PASSTHROUGH_COLUMNS
    )
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stages_preserve_input_columns(spark, odd_docs, name, stage):
    result_df, empty_result_df = (
        stage(spark, df, sample_folder("sf0.001"))
        for df in (odd_docs, save(odd_docs.limit(0)))
    )
    arrow_table = result_df.toArrow()
    is_last_stage = name == corpus_pipeline.STAGES[-1][0]
    assert is_last_stage or result_df.dtypes == odd_docs.dtypes
    assert all(
        set(arrow_table[column].to_pylist()) <= {column}
        for column in PASSTHROUGH_COLUMNS + ([] if is_last_stage else RESULT_COLUMNS)
    )
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
