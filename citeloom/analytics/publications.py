"""Publication queries: abstracts, journal issues, related works and open access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    when,
)

from citeloom.functions.text import abstract_words
from citeloom.operators.joins import SkewJoin, skew_join
from citeloom.operators.sizing import repartition_small_input
from citeloom.sources.corpus import Corpus


def abstract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each work's abstract from the stored inverted index and count its words."""
    works = repartition_small_input(
        Corpus(spark, data_dir).top("works", "abstract_inverted_index"), "id"
    )
    words = works.select("id", abstract_words("abstract_inverted_index").alias("words"))
    return words.selectExpr(
        "id", "array_join(words, ' ') AS abstract", "array_size(words) AS word_count"
    )


def open_access_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works by publication year and open-access status, with each status's share of the yearly total."""
    corpus = Corpus(spark, data_dir)
    open_access = corpus.top(
        "works_open_access", "is_oa", "oa_status", "any_repository_has_fulltext"
    )
    counts = (
        corpus.works("publication_year")
        .join(open_access, "work_id", "left")
        .groupBy("publication_year", "oa_status")
        .agg(
            count("*").alias("work_count"),
            count_if("is_oa").alias("oa_count"),
            count_if("any_repository_has_fulltext").alias("repository_count"),
        )
    )
    year_total = F.sum("work_count").over(Window.partitionBy("publication_year"))
    return counts.withColumn("year_share", col("work_count") / year_total)


def open_access_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each work's open-access locations, with its primary source and best open-access location."""
    corpus = Corpus(spark, data_dir)
    works, locations, primary_locations, best_oa_locations = corpus.latest(
        {
            "works": ["title"],
            "works_locations": ["source_id", "is_oa"],
            "works_primary_locations": ["source_id"],
            "works_best_oa_locations": ["source_id", "pdf_url", "license"],
        }
    )
    location_stats = locations.groupBy("work_id").agg(
        count("*").alias("listed"),
        count_if("is_oa").alias("open"),
        expr("sort_array(collect_set(source_id) FILTER (WHERE is_oa)) AS open_sources"),
    )
    sources = corpus.catalog("sources", "display_name").toDF("source_id", "source_name")
    return (
        works.toDF("work_id", "title")
        .join(location_stats, "work_id", "left")
        .join(primary_locations.toDF("work_id", "primary_source_id"), "work_id", "left")
        .join(
            skew_join(best_oa_locations, sources, "source_id", how="left"),
            "work_id",
            "left",
        )
        .selectExpr(
            "work_id",
            "title",
            "int(coalesce(listed, 0)) AS location_count",
            "int(coalesce(open, 0)) AS oa_location_count",
            "coalesce(open_sources, array()) AS oa_source_ids",
            "primary_source_id",
            "source_id AS best_source_id",
            "source_name AS best_source_name",
            "pdf_url AS best_pdf_url",
            "license AS best_license",
        )
    )


def journal_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work count, year range and numeric page range for each issue of each source."""
    corpus = Corpus(spark, data_dir)
    works, primary_locations, biblio = corpus.latest(
        {
            "works": ["publication_year"],
            "works_primary_locations": ["source_id"],
            "works_biblio": ["volume", "issue", "first_page", "last_page"],
        }
    )
    issues = (
        biblio.filter("volume != ''")
        .join(primary_locations, "work_id")
        .join(works.withColumnRenamed("id", "work_id"), "work_id")
        .groupBy("source_id", "volume", "issue")
        .agg(
            count("*").alias("work_count"),
            F.min("publication_year").alias("first_year"),
            F.max("publication_year").alias("last_year"),
            F.min(_parse_page_number("first_page")).alias("first_page"),
            F.max(_parse_page_number("last_page")).alias("last_page"),
        )
    )
    sources = corpus.catalog("sources", "display_name").toDF("source_id", "source_name")
    enriched_issues = SkewJoin(primary_locations, "source_id").join(
        issues, sources, "left"
    )
    return enriched_issues.select(
        "source_id", "volume", "issue", "source_name", *issues.columns[3:]
    )


def related_work_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each work's related works in the corpus, most cited first, and flag those it already cites."""
    works, related_works, references = Corpus(spark, data_dir).latest(
        {
            "works": ["title", "publication_year", "cited_by_count"],
            "works_related_works": ["related_work_id"],
            "works_referenced_works": ["referenced_work_id"],
        }
    )
    links = (
        related_works.withColumn("is_reference", lit(False))
        .union(references.withColumn("is_reference", lit(True)))
        .filter("work_id != related_work_id")
        .groupBy("work_id", "related_work_id")
        .agg(
            bool_or("is_reference").alias("already_cited"),
            bool_and("is_reference").alias("only_cited"),
        )
        .filter("NOT only_cited")
    )
    enriched_links = SkewJoin(related_works, "related_work_id").join(
        links, works.withColumnRenamed("id", "related_work_id")
    )
    # Window partitions stay small: each holds the related works of a single record.
    most_cited_first = Window.partitionBy("work_id").orderBy(
        desc_nulls_last("cited_by_count"), "related_work_id"
    )
    return enriched_links.select(
        "work_id",
        "related_work_id",
        row_number().over(most_cited_first).alias("position"),
        "title",
        "publication_year",
        "cited_by_count",
        "already_cited",
    )


def funder_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each funder's work count, total citations and open-access share."""
    works, funders, open_access = Corpus(spark, data_dir).latest(
        {
            "works": ["cited_by_count"],
            "works_funders": ["funder_id", "funder_name"],
            "works_open_access": ["is_oa"],
        }
    )
    return (
        funders.groupBy("work_id", "funder_id")
        .agg(F.min("funder_name").alias("funder_name"))
        .join(works.withColumnRenamed("id", "work_id"), "work_id")
        .join(open_access, "work_id", "left")
        .groupBy("funder_id")
        .agg(
            F.min("funder_name").alias("funder_name"),
            count("*").alias("work_count"),
            expr("sum(coalesce(cited_by_count, 0)) AS citations"),
            expr("count_if(is_oa) / count(*) AS oa_share"),
        )
    )


def _parse_page_number(column: str) -> Column:
    return when(col(column).rlike(r"^\d{1,9}\z"), col(column).try_cast("int"))
