"""Research output and collaboration metrics for institutions and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    lead,
    xxhash64,
)

from citeloom.operators.joins import SkewJoin, join_many_to_many, skew_join
from citeloom.operators.pairs import pairs_within
from citeloom.sources.corpus import Corpus
from citeloom.sources.scratch import save

# 2^14 HyperLogLog registers give a standard error of 0.8%, and small sets are counted exactly.
PROFILE_SKETCH_BITS = 14


def institution_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the works shared by each pair of institutions and flag international pairs."""
    corpus = Corpus(spark, data_dir)
    affiliations = _read_affiliations(corpus)
    work_institutions = affiliations.distinct()
    collaborations = SkewJoin(affiliations, "work_id").join(
        work_institutions, _count_partners(work_institutions).filter("partners > 1")
    )
    pairs = (
        pairs_within(collaborations, "work_id", "institution_id", "partners")
        .groupBy(col("a").alias("institution_a"), col("b").alias("institution_b"))
        .agg(count("*").alias("shared_works"))
    )
    institutions = corpus.catalog("institutions", "display_name", "country_code")
    institution_join = SkewJoin(affiliations, "institution_id")
    for side in "ab":
        institution_lookup = institutions.toDF(
            f"institution_{side}", f"name_{side}", f"country_{side}"
        )
        pairs = institution_join.join(
            pairs, institution_lookup, "left", on=f"institution_{side}"
        )
    return pairs.select(
        "institution_a",
        "institution_b",
        "shared_works",
        "name_a",
        "name_b",
        "country_a",
        "country_b",
    ).withColumn("is_international", col("country_a") != col("country_b"))


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's yearly work count and the share co-authored with another country."""
    corpus = Corpus(spark, data_dir)
    affiliations = _read_affiliations(corpus)
    countries = corpus.catalog("institutions", "country_code").toDF(
        "institution_id", "country_code"
    )
    affiliation_countries = SkewJoin(affiliations, "institution_id").join(
        affiliations, countries.filter("country_code != ''")
    )
    # The collected set is bounded by the number of country codes in the catalog.
    work_countries = affiliation_countries.groupBy("work_id").agg(
        collect_set("country_code").alias("countries")
    )
    return (
        work_countries.join(corpus.works("publication_year"), "work_id")
        .selectExpr(
            "explode(countries) AS country_code",
            "publication_year",
            "size(countries) > 1 AS is_international",
        )
        .groupBy("country_code", "publication_year")
        .agg(
            count("*").alias("work_count"),
            count_if("is_international").alias("international_count"),
        )
        .withColumn(
            "international_share", col("international_count") / col("work_count")
        )
    )


def institution_year_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each institution's works, citations and open-access works per year.

    ``work_count`` counts a work in full for each of its institutions; ``fractional_works`` splits it equally among them.
    """
    corpus = Corpus(spark, data_dir)
    affiliations = _read_affiliations(corpus)
    work_institutions = affiliations.distinct()
    works = (
        _count_partners(work_institutions)
        .join(corpus.works("publication_year", "cited_by_count"), "work_id")
        .join(corpus.top("works_open_access", "is_oa"), "work_id", "left")
    )
    return (
        SkewJoin(affiliations, "work_id")
        .join(work_institutions, works)
        .groupBy("institution_id", "publication_year")
        .agg(
            count("*").alias("work_count"),
            expr("sum(1 / partners) AS fractional_works"),
            expr("sum(coalesce(cited_by_count, 0)) AS citations"),
            count_if("is_oa").alias("oa_count"),
        )
    )


def author_mobility_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors who moved from one institution to another, per year of arrival.

    Each year in which an author publishes with an affiliation is compared with the next such year. Every pair of
    a dropped and an added institution is a move. ``fractional_authors`` splits an author equally among their
    moves in that year.
    """
    corpus = Corpus(spark, data_dir)
    authorships = corpus.table("works_authorships").filter("institution_id != ''")
    work_years = corpus.works("publication_year").toDF("work_id", "year").dropna()
    dated_authorships = skew_join(
        authorships.select("work_id", "author_id", "institution_id"),
        work_years,
        "work_id",
    )
    affiliations = save(dated_authorships.drop("work_id").distinct())
    # Window partitions stay small: one row per year for a single author.
    next_year = lead("year").over(Window.partitionBy("author_id").orderBy("year"))
    year_pairs = (
        affiliations.select("author_id", "year")
        .distinct()
        .withColumn("next_year", next_year)
        .dropna()
    )
    previous_affiliations = skew_join(
        affiliations, year_pairs, "author_id", "year"
    ).selectExpr("author_id", "next_year", "institution_id", "-1")
    deltas = affiliations.selectExpr(
        "author_id", "year", "institution_id", "1 AS change"
    ).union(previous_affiliations)
    keys = ("author_id", "year")
    changes = save(
        deltas.groupBy(*keys, "institution_id")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )

    move_counts = changes.groupBy(*keys).agg(
        expr("count_if(change < 0) * count_if(change > 0) AS moves")
    )
    dropped = skew_join(
        changes.filter("change < 0"), move_counts.filter("moves > 0"), *keys
    )
    added = changes.filter("change > 0").selectExpr(
        *keys, "institution_id AS to_institution"
    )
    flows = (
        join_many_to_many(
            save(
                dropped.selectExpr(*keys, "institution_id AS from_institution", "moves")
            ),
            added,
            *keys,
        )
        .groupBy("from_institution", "to_institution", "year")
        .agg(
            count("*").alias("author_count"),
            expr("sum(1 / moves) AS fractional_authors"),
        )
    )
    enriched_flows = flows
    countries = corpus.catalog("institutions", "country_code")
    institution_join = SkewJoin(changes, "institution_id")
    for side in ("from", "to"):
        country_lookup = countries.toDF(f"{side}_institution", f"{side}_country")
        enriched_flows = institution_join.join(
            enriched_flows, country_lookup, "left", on=f"{side}_institution"
        )
    return enriched_flows.select(*flows.columns, "from_country", "to_country")


def approx_institution_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and work counts per institution, plus a grand total row with a null id.

    Mergeable HyperLogLog sketches are built in a single pass, so only the sketches are shuffled.
    """

    def build_sketch(column: str):
        return hll_sketch_agg(xxhash64(column), PROFILE_SKETCH_BITS)

    authorships = Corpus(spark, data_dir).table("works_authorships")
    by_institution = authorships.groupBy("institution_id")
    sketches = save(
        by_institution.agg(
            build_sketch("author_id").alias("authors"),
            build_sketch("work_id").alias("works"),
        )
    )
    grand_total = sketches.selectExpr(
        "string(NULL)", "hll_union_agg(authors)", "hll_union_agg(works)"
    )
    return (
        sketches.filter("institution_id IS NOT NULL")
        .union(grand_total)
        .selectExpr(
            "institution_id",
            "hll_sketch_estimate(authors) AS authors",
            "hll_sketch_estimate(works) AS works",
        )
    )


def _read_affiliations(corpus: Corpus) -> DataFrame:
    return (
        corpus.table("works_authorships")
        .filter("institution_id != ''")
        .select("work_id", "institution_id")
    )


def _count_partners(work_institutions: DataFrame) -> DataFrame:
    return work_institutions.groupBy("work_id").agg(count("*").alias("partners"))
