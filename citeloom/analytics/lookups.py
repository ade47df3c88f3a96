"""Queries that resolve the stored lookup requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    sort_array,
)

from citeloom.functions.text import parse_iso_date, parse_string_array
from citeloom.operators.joins import KeySet, join_many_to_many, rows_matching, skew_join
from citeloom.operators.sizing import materialize_for_reuse
from citeloom.operators.versions import LATEST, deduplicate_by_key
from citeloom.plans.identifiers import (
    PREFIXES,
    normalized_lookup_key,
    read_titles_and_identifiers,
)
from citeloom.sources.corpus import Corpus

_SERIES_KINDS = ("author", "concept", "institution", "publisher", "source")
_SERIES_COLUMNS = ("year", "works_count", "cited_by_count", "oa_works_count")


def work_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the work for each ``work`` request and parse its publication date. Unmatched requests are kept."""
    corpus = Corpus(spark, data_dir)
    requests = corpus.requests("work")
    columns = (
        "doi",
        "title",
        "type",
        "publication_year",
        "publication_date",
        "cited_by_count",
    )
    works = corpus.top("works", *columns, among=requests.select("id")).withColumn(
        "found", lit(True)
    )
    return skew_join(requests, works, "id", how="left").select(
        "request_id",
        col("id").alias("work_id"),
        col("found").isNotNull().alias("found"),
        "doi",
        "title",
        "type",
        "publication_year",
        parse_iso_date(col("publication_date")).alias("published_on"),
        "cited_by_count",
    )


def author_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the author for each ``author`` request, with alternative names and last known institution."""
    corpus = Corpus(spark, data_dir)
    requests = corpus.requests("author")
    columns = (
        "display_name",
        "orcid",
        "works_count",
        "display_name_alternatives",
        "last_known_institution",
    )
    authors = materialize_for_reuse(
        corpus.top("authors", *columns, among=requests.select("id"))
    )
    institutions = corpus.catalog("institutions", "display_name", "country_code")
    enriched_authors = skew_join(
        authors.withColumnRenamed("last_known_institution", "institution_id"),
        institutions.toDF("institution_id", "institution_name", "country_code"),
        "institution_id",
        how="left",
    )
    return skew_join(
        requests, enriched_authors.withColumn("found", lit(True)), "id", how="left"
    ).select(
        "request_id",
        col("id").alias("author_id"),
        col("found").isNotNull().alias("found"),
        "display_name",
        "orcid",
        "works_count",
        parse_string_array("display_name_alternatives").alias("other_names"),
        "institution_id",
        "institution_name",
        "country_code",
    )


def doi_pmid_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the works matching each ``doi`` or ``pmid`` request, ignoring the identifier's case and prefix."""
    corpus = Corpus(spark, data_dir)
    requests = corpus.requests(*PREFIXES).select(
        "request_id", "kind", normalized_lookup_key(spark)
    )
    works, identifiers = read_titles_and_identifiers(corpus)
    matched_ids = materialize_for_reuse(
        rows_matching(identifiers, "key", requests.select("key"))
    )
    matched_works = materialize_for_reuse(
        matched_ids.join(
            rows_matching(works, "id", matched_ids.select("work_id")).toDF(
                "work_id", "title"
            ),
            "work_id",
        )
    )
    match_counts = matched_works.groupBy("kind", "key").agg(count("*").alias("matches"))
    requests_with_counts = materialize_for_reuse(
        skew_join(requests, match_counts, "kind", "key", how="left").fillna(
            0, ["matches"]
        )
    )
    return (
        join_many_to_many(requests_with_counts, matched_works, "kind", "key")
        .unionByName(
            requests_with_counts.filter("matches = 0"), allowMissingColumns=True
        )
        .select("request_id", "kind", "work_id", "title", "matches")
    )


def author_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every work by each requested author, with the author's affiliations on that work."""
    corpus = Corpus(spark, data_dir)
    authorships = corpus.ordered_by("works_authorships", "author_id").drop(
        "raw_affiliation_string"
    )
    requested_authorships = materialize_for_reuse(
        rows_matching(authorships, "author_id", corpus.requested_ids("author"))
        .groupBy("author_id", "work_id")
        .agg(
            expr("any(author_position <=> 'first') AS is_first_author"),
            sort_array(collect_set("institution_id")).alias("institution_ids"),
        )
    )
    work_ids = KeySet(requested_authorships.select("work_id"))
    work_authors = rows_matching(
        corpus.table("works_authorships").select("work_id", "author_id"),
        "work_id",
        work_ids,
    )
    works = corpus.works(
        "title", "publication_year", "cited_by_count", among=work_ids
    ).join(
        work_authors.groupBy("work_id").agg(
            count_distinct("author_id").alias("author_count")
        ),
        "work_id",
    )
    return skew_join(requested_authorships, works, "work_id").select(
        "author_id",
        "work_id",
        "title",
        "publication_year",
        "cited_by_count",
        "is_first_author",
        "institution_ids",
        "author_count",
    )


def entity_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts for the requested authors, concepts, institutions, publishers and sources.

    If a record has duplicate entries for a year, the last one is kept. Missing years are not filled in.
    """
    corpus = Corpus(spark, data_dir)

    def read_yearly_counts(kind: str) -> DataFrame:
        table_name = f"{kind}s_counts_by_year"
        requested_ids = corpus.requested_ids(kind)
        if kind == "author":
            (counts,) = corpus.latest({table_name: _SERIES_COLUMNS}, with_ordinal=True)
        else:
            counts = corpus.catalog(table_name, *_SERIES_COLUMNS, with_ordinal=True)
        requested_counts = rows_matching(
            counts if table_name in corpus.warehouse else materialize_for_reuse(counts),
            f"{kind}_id",
            requested_ids,
        )
        return requested_counts.selectExpr(
            f"'{kind}s' AS entity",
            f"{kind}_id AS entity_id",
            *_SERIES_COLUMNS,
            "ordinal",
        )

    yearly_counts = reduce(
        DataFrame.union, map(read_yearly_counts, _SERIES_KINDS)
    ).filter("year IS NOT NULL")
    series = deduplicate_by_key(
        yearly_counts, ["entity", "entity_id", "year"], ["ordinal"], LATEST
    ).drop("ordinal")
    # Window partitions stay small: one row per year for a single entity.
    cumulative_window = Window.partitionBy("entity", "entity_id").orderBy("year")
    return series.withColumn(
        "cumulative_works",
        F.sum(coalesce("works_count", lit(0))).over(cumulative_window),
    )
