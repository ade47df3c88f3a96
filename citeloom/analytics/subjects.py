"""Subject analytics for works: topics, fields, concepts and Medical Subject Headings (MeSH)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, expr

from citeloom.operators.joins import SkewJoin, skew_join
from citeloom.operators.sizing import materialize_for_reuse
from citeloom.sources.corpus import Corpus
from citeloom.sources.scratch import save

_LEVELS_ABOVE_TOPIC = ("subfield", "field", "domain")


def main_fields(corpus: Corpus) -> DataFrame:
    """Return (work_id, field_id) for each work's highest-scoring topic, breaking ties by lowest topic id.

    Works whose top topic has no known field are dropped; there is no fallback to the next topic.
    """
    assignments = corpus.table("works_topics")
    sort_key = "struct(score IS NULL, NOT isnan(score), -score, topic_id)"
    top_topics = assignments.groupBy("work_id").agg(
        expr(f"min({sort_key}).topic_id AS topic_id")
    )
    fields = (
        corpus.catalog("topics", "field_id")
        .toDF("topic_id", "field_id")
        .filter("field_id != ''")
    )
    return (
        SkewJoin(assignments, "topic_id")
        .join(top_topics, fields)
        .select("work_id", "field_id")
    )


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct works per topic, subfield, field and domain, with their share of all works with a topic."""
    corpus = Corpus(spark, data_dir)
    assignments = corpus.table("works_topics").select("work_id", "topic_id")
    columns = [
        f"{level}_{suffix}"
        for level in _LEVELS_ABOVE_TOPIC
        for suffix in ("id", "display_name")
    ]
    topics = corpus.catalog("topics", "display_name", *columns)

    ancestor_args = ", ".join(
        f"'{level}', {level}_id, {level}_display_name" for level in _LEVELS_ABOVE_TOPIC
    )
    subjects = topics.selectExpr(
        "id AS topic_id",
        f"stack(4, 'topic', id, display_name, {ancestor_args}) AS (level, subject_id, subject_name)",
    ).filter("subject_id != ''")
    names = subjects.groupBy("level", "subject_id").agg(
        F.min("subject_name").alias("subject_name")
    )

    rolled_up = skew_join(assignments, subjects.filter("level != 'topic'"), "topic_id")
    counts = (
        rolled_up.select("level", "subject_id", "work_id")
        .union(assignments.selectExpr("'topic'", "topic_id", "work_id"))
        .groupBy("level", "subject_id")
        .agg(count_distinct("work_id").alias("work_count"))
    )
    total_works = assignments.select(count_distinct("work_id")).scalar()
    return counts.join(names, ["level", "subject_id"], "left").select(
        "level",
        "subject_id",
        "subject_name",
        "work_count",
        (col("work_count") / total_works).alias("share"),
    )


def concept_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct works per concept, both tagged directly and including descendant concepts."""
    corpus = Corpus(spark, data_dir)
    tags = save(*corpus.latest({"works_concepts": ["concept_id"]}))
    inherited = skew_join(
        tags,
        corpus.catalog("concepts_ancestors", "ancestor_id").distinct(),
        "concept_id",
    )
    counts = (
        tags.selectExpr("concept_id", "work_id", "true AS is_direct")
        .union(inherited.selectExpr("ancestor_id", "work_id", "false"))
        .groupBy("concept_id", "work_id")
        .agg(bool_or("is_direct").alias("is_direct"))
        .groupBy("concept_id")
        .agg(
            count_if("is_direct").alias("direct_works"), count("*").alias("total_works")
        )
    )
    concepts = corpus.catalog("concepts", "display_name", "level").withColumnRenamed(
        "id", "concept_id"
    )
    return counts.join(concepts, "concept_id", "left").select(
        *concepts.columns, "direct_works", "total_works"
    )


def mesh_major_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works (overall and as a major topic) and distinct qualifiers per MeSH descriptor."""
    columns = ["descriptor_ui", "descriptor_name", "qualifier_ui", "is_major_topic"]
    (headings,) = Corpus(spark, data_dir).latest({"works_mesh": columns})
    return (
        headings.filter("descriptor_ui != ''")
        .groupBy("descriptor_ui")
        .agg(
            F.min("descriptor_name").alias("descriptor_name"),
            count_distinct("work_id").alias("work_count"),
            expr(
                "count(DISTINCT work_id) FILTER (WHERE is_major_topic) AS major_work_count"
            ),
            expr("count(DISTINCT nullif(qualifier_ui, '')) AS qualifier_count"),
        )
    )


def field_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations between each pair of main fields, with their share of the citing field's total."""
    corpus = Corpus(spark, data_dir)
    references = corpus.table("works_referenced_works")
    fields = materialize_for_reuse(main_fields(corpus))
    # Pre-aggregate before the second join so a highly cited work has only one row per citing field.
    citation_counts = (
        SkewJoin(references, "work_id")
        .join(references.distinct(), fields.toDF("work_id", "citing_field"), "left")
        .groupBy("citing_field", "referenced_work_id")
        .count()
    )
    return (
        citation_counts.join(
            fields.toDF("referenced_work_id", "cited_field"),
            "referenced_work_id",
            "left",
        )
        .groupBy("citing_field", "cited_field")
        .agg(F.sum("count").alias("citations"))
        .withColumn(
            "share",
            col("citations")
            / F.sum("citations").over(Window.partitionBy("citing_field")),
        )
    )
