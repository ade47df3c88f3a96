"""Citation indicators for authors, journals and works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, percentile_approx, try_divide

from citeloom.analytics.subjects import main_fields
from citeloom.operators.joins import SkewJoin, join_many_to_many, skew_join
from citeloom.operators.sizing import materialize_for_reuse
from citeloom.sources.corpus import Corpus

# Limits the relative rank error of approximate percentiles to 1/10,000.
PERCENTILE_ACCURACY = 10_000


def author_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's work count, citations, h-index and self-citations from the citation graph."""
    corpus = Corpus(spark, data_dir)
    authorships = corpus.table("works_authorships")
    references = corpus.table("works_referenced_works")
    work_authors = materialize_for_reuse(
        authorships.select("work_id", "author_id").distinct()
    )
    citations = materialize_for_reuse(
        references.filter("work_id != referenced_work_id").distinct()
    )

    citation_counts = citations.groupBy(col("referenced_work_id").alias("work_id")).agg(
        count("*").alias("received")
    )
    histogram = (
        skew_join(work_authors, citation_counts, "work_id", how="left")
        .groupBy("author_id", expr("coalesce(received, 0) AS received"))
        .agg(count("*").alias("works"))
    )
    # Window partitions stay small: an author has at most about sqrt(2 * total citations) distinct citation counts.
    most_cited_first = Window.partitionBy("author_id").orderBy(desc("received"))
    indicators = (
        histogram.withColumn("works_as_cited", F.sum("works").over(most_cited_first))
        .groupBy("author_id")
        .agg(
            F.sum("works").alias("work_count"),
            expr("sum(works * received) AS citations"),
            expr("max(least(received, works_as_cited)) AS h_index"),
        )
    )
    return indicators.join(
        _self_citations(work_authors, citations), "author_id", "left"
    ).fillna(0, ["self_citations"])


def _self_citations(work_authors: DataFrame, citations: DataFrame) -> DataFrame:
    """Count, for each author, the citations between two of their own works.

    Each citation is joined to the shorter of its two author lists and then matched against the longer one,
    which avoids a row explosion for highly cited works with thousands of authors.
    """
    author_counts = work_authors.groupBy("work_id").count()
    citations_with_counts = citations
    for join_key, side in (("work_id", "citing"), ("referenced_work_id", "cited")):
        side_counts = author_counts.selectExpr(
            f"work_id AS {join_key}", f"struct(count, work_id) AS {side}"
        )
        citations_with_counts = SkewJoin(citations, join_key).join(
            citations_with_counts, side_counts
        )
    ordered_pairs = citations_with_counts.selectExpr(
        "least(citing, cited).work_id AS work_id",
        "greatest(citing, cited).work_id AS larger",
    )
    pairs_with_authors = join_many_to_many(
        materialize_for_reuse(ordered_pairs), work_authors, "work_id"
    )
    candidates = pairs_with_authors.groupBy(
        "author_id", col("larger").alias("work_id")
    ).count()
    matches = candidates.join(work_authors, ["author_id", "work_id"])
    return matches.groupBy("author_id").agg(F.sum("count").alias("self_citations"))


def source_two_year_citedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per source and year, the mean citations received that year by its works from the previous two years."""
    corpus = Corpus(spark, data_dir)
    references = corpus.table("works_referenced_works")
    work_years = (
        corpus.works("publication_year")
        .selectExpr("work_id", "bigint(publication_year) AS year")
        .dropna()
    )
    citation_counts = (
        SkewJoin(references, "work_id")
        .join(references.distinct(), work_years)
        .groupBy(col("referenced_work_id").alias("work_id"), "year")
        .agg(count("*").alias("received"))
    )
    return (
        work_years.join(corpus.top("works_primary_locations", "source_id"), "work_id")
        .selectExpr(
            "work_id", "source_id", "explode(array(year + 1, year + 2)) AS year"
        )
        .join(citation_counts, ["work_id", "year"], "left")
        .groupBy("source_id", "year")
        .agg(
            count("*").alias("item_count"),
            expr("sum(coalesce(received, 0)) AS citations"),
        )
        .withColumn("citedness", col("citations") / col("item_count"))
    )


def field_normalized_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each work's citation count against its peers, the works in the same field and year.

    ``normalized_citations`` is the count divided by the peer mean; ``percentile`` is the fraction of peers
    with fewer citations.
    """
    corpus = Corpus(spark, data_dir)
    works = materialize_for_reuse(
        corpus.works("publication_year", "cited_by_count")
        .dropna()
        .join(main_fields(corpus), "work_id")
    )
    group_keys = ["field_id", "publication_year", "cited_by_count"]
    # The windows run over the distinct citation counts of each field and year rather than over individual works.
    peer_window = Window.partitionBy("field_id", "publication_year")
    peer_count = F.sum("count").over(peer_window)
    peer_mean = (
        F.sum(col("count") * col("cited_by_count")).over(peer_window) / peer_count
    )
    less_cited_count = F.sum("count").over(peer_window.orderBy("cited_by_count")) - col(
        "count"
    )
    peer_stats = (
        works.groupBy(*group_keys)
        .count()
        .select(
            *group_keys,
            peer_count.alias("peer_count"),
            try_divide("cited_by_count", peer_mean).alias("normalized_citations"),
            (less_cited_count / peer_count).alias("percentile"),
        )
    )
    return skew_join(works, peer_stats, *group_keys).select(
        "work_id", *peer_stats.columns
    )


def approx_citation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts for each publication year."""
    works = (
        Corpus(spark, data_dir)
        .works("publication_year", "cited_by_count")
        .filter("cited_by_count IS NOT NULL")
    )
    percentiles = percentile_approx(
        "cited_by_count", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    return (
        works.groupBy("publication_year")
        .agg(count("*").alias("work_count"), percentiles.alias("marks"))
        .selectExpr(
            "publication_year",
            "work_count",
            "marks[0] AS p50",
            "marks[1] AS p90",
            "marks[2] AS p99",
        )
    )
