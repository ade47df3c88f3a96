"""Queries that apply each operator to a full table in a data folder, using production settings.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Results use digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    struct,
    xxhash64,
)

from citeloom.llm import byte_bpe
from citeloom.llm.context_mixing import ContextMixingModel
from citeloom.llm.html_extraction import extract_text
from citeloom.llm.jaccard_join import JaccardJoin
from citeloom.llm.line_dedup import remove_repeated_lines
from citeloom.llm.mixing import Curriculum, round_robin_schedules
from citeloom.llm.ngram_classifier import NgramClassifier
from citeloom.llm.quality import QualityRules
from citeloom.llm.sharding import ShardTree, assign_shards
from citeloom.llm.substring_dedup import remove_repeats
from citeloom.llm.top_k import TopK, quantize
from citeloom.llm.unigram_model import UnigramModel
from citeloom.llm.words import normalize_whitespace
from citeloom.sources.files import literal_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Sources get average weights of 5, 2 and 1, round-robin. During training the highest decays and the lowest ramps up.
CURRICULUM = Curriculum(
    round_robin_schedules((6, 5, 4), (2,), (0.5, 0.5, 2.5)), volume=1.5, max_epochs=2
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def train_quality_rules(spark: SparkSession, folder: str) -> QualityRules:
    """Return the default quality rules with a classifier trained on the folder's labelled documents."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return QualityRules(NgramClassifier.fit(documents, labels, "quality"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word sequences found in an earlier document, and return counts and a digest of the remaining text."""
    deduplicated = remove_repeats(_read_texts(spark, folder), min_words=13)
    text_digest = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        text_digest,
        size("repeats").alias("n_repeats"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenizer = byte_bpe.Tokenizer.from_file(VOCABULARY_FILE, tokenizer_folder)
    return byte_bpe.encode(
        _read_texts(spark, folder), tokenizer, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        _read_texts(spark, folder)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first training position."""
    scheduled = CURRICULUM.place(
        read_table(spark, folder, "documents").select("doc_id", "text", "source")
    )
    sampled = scheduled.withColumns(
        {"taken": col("size") * size("positions"), "position": get("positions", 0)}
    )
    result = sampled.select(
        "doc_id", "size", "source_size", "target", "taken", "position"
    )
    return result.orderBy(asc_nulls_last("position"), "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 24 shards by id, and also return its shard after a 25th is added.

    The 24 shards fill two regions, so the 25th starts a third and rows move only to the new shard. ``size`` is the
    text length in bytes plus 8 for the id; a null text counts as 0 bytes.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    metrics = {
        "size": length(text_bytes).cast("long") + 8,
        "text_crc32": crc32(text_bytes),
    }
    return assign_shards(
        _read_texts(spark, folder).withColumns(metrics), ShardTree.filled(24)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        ShardTree.filled(25).shard_of("doc_id").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's context-mixing and unigram log10 probabilities, holding 1/7 out of training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    docs = _read_texts(spark, folder).withColumn("held_out", fold.eqNullSafe(2))
    train_docs = docs.filter("NOT held_out")
    unigram_model = UnigramModel.fit(train_docs)
    # Join only the scores to avoid shuffling the texts. Duplicate rows get identical scores.
    keyed_docs = docs.withColumn(
        "key", struct("doc_id", xxhash64("text").alias("version"))
    )
    mixing_scores = ContextMixingModel.fit(train_docs).score(
        keyed_docs.select("key", "text"), keep_text=False
    )
    scored = unigram_model.score(keyed_docs).join(
        mixing_scores.dropDuplicates(["key"]).hint("merge"), "key"
    )
    return scored.withColumn(
        "train_tokens", lit(unigram_model.tokens).cast("long")
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove three-line sequences that occur earlier in the corpus from each document."""
    return remove_repeated_lines(_read_texts(spark, folder)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th id, quantizing with a scale of 256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("impacts")
    )
    return TopK(k=5).search(vectors.filter("vec_id % 50 = 0"), vectors)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    assessed = train_quality_rules(spark, folder).assess(_read_texts(spark, folder))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select("doc_id", *metric_cols, "base_failed", "kept", "probability")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
