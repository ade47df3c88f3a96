"""A five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but the last
preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from citeloom.llm import byte_bpe
from citeloom.llm.frames import apply_to_columns, checkpoint_step
from citeloom.llm.jaccard_join import JaccardJoin
from citeloom.llm.line_dedup import remove_repeated_lines
from citeloom.llm.queries import (
    CURRICULUM,
    VOCABULARY_FILE,
    read_table,
    train_quality_rules,
)
from citeloom.llm.words import WORD


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. The classifier trains on labels in ``sf_dir``."""
    return train_quality_rules(spark, sf_dir).filter(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents that lose all their words.

    ``n_chars`` is recomputed. Null texts and rows without an id pass through; duplicate rows are treated identically.
    """

    def remove_duplicate_spans(df: DataFrame) -> DataFrame:
        return remove_repeated_lines(df).filter(
            (col("n_removed_lines") == 0) | col("text").rlike(WORD)
        )

    deduped_df = apply_to_columns(docs, remove_duplicate_spans, "doc_id", "text")
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per connected component, using a Jaccard threshold of 0.8 on 5-word shingles.

    Rows with no words or no id belong to no component and are retained. Duplicate rows are collapsed to one.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).one_per_component(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row as often as the curriculum specifies, in training order. Rows with no words are excluded."""
    return apply_to_columns(docs, CURRICULUM.mix, "doc_id", "text", "source")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``round_trips`` flags whether decoding restores the text.

    Null text is treated as empty. Duplicate rows are encoded separately.
    """
    encoded_df = byte_bpe.encode(
        docs, byte_bpe.Tokenizer.from_file(VOCABULARY_FILE), round_trip=True
    )
    original_bytes = coalesce("text", lit("")).cast("binary")
    return encoded_df.withColumn("round_trips", col("decoded") == original_bytes).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs
