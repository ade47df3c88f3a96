"""Citation graph queries: neighbourhoods of seed works and graph-wide metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    sort_array,
    struct,
)

from citeloom.functions.text import abstract
from citeloom.operators.communities import find_communities
from citeloom.operators.graphs import hops_from, page_rank
from citeloom.operators.joins import KeySet, SkewJoin, rows_matching, skew_join
from citeloom.operators.pairs import overlapping_sets
from citeloom.operators.sizing import materialize_for_reuse, repartition_small_input
from citeloom.session import run_concurrently
from citeloom.sources.corpus import Corpus, Ids
from citeloom.sources.scratch import save, scratch_path
from citeloom.sources.warehouse import Warehouse

REPORT_COLUMNS = (
    "id",
    "is_citing",
    "is_cited",
    "title",
    "display_name",
    "authorships",
    "abstract",
    "doi",
    "publication_date",
    "cited_by_count",
    "type",
    "pdf_url",
    "funders",
    "is_oa",
    "language",
    "oa_url",
    "source_display_name",
    "source_id",
)


def citation_neighborhood(
    spark: SparkSession, data_dir: str, works: Ids | None = None
) -> DataFrame:
    """Return the distinct works that cite (``citing``) or are cited by (``cited``) any of ``works``.

    Throughout this module, ``works`` defaults to the requested work ids.
    """
    return _get_citation_neighbours(Corpus(spark, data_dir), works).distinct()


def citation_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    works: Ids | None = None,
) -> DataFrame:
    """Return one row of metadata for each work that cites or is cited by any of ``works``.

    The report is also written to ``output`` as the tables ``citing_works`` and ``cited_works``. It reads only
    core tables, so ``funders`` is null.
    """
    return _report(Corpus(spark, data_dir), output, works, with_funders=False)


def citation_report_with_funders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    works: Ids | None = None,
) -> DataFrame:
    """Return the citation report with each work's distinct funders from ``works_funders``.

    Funders are listed by name, falling back to the id.
    """
    return _report(Corpus(spark, data_dir), output, works, with_funders=True)


def citation_hops(
    spark: SparkSession, data_dir: str, steps: int = 3, works: Ids | None = None
) -> DataFrame:
    """Return the works up to ``steps`` citation hops backward (``cited``) or forward (``citing``) from ``works``."""
    corpus = Corpus(spark, data_dir)
    seeds = corpus.requested_ids("work", works)

    def traverse(direction: str, *edge_cols: str) -> DataFrame:
        reached = hops_from(
            seeds,
            corpus.ordered_by("works_referenced_works", edge_cols[0]).select(
                *edge_cols
            ),
            steps,
        )
        return reached.selectExpr("node AS id", f"'{direction}' AS direction", "hops")

    backward = partial(traverse, "cited", "work_id", "referenced_work_id")
    forward = partial(traverse, "citing", "referenced_work_id", "work_id")
    cited, citing = run_concurrently(spark, [backward, forward])
    return cited.union(citing)


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's counts of distinct citing and referenced works, plus the provider's citation count.

    All three are computed in one pre-aggregated shuffle, without a join.
    """
    corpus = Corpus(spark, data_dir)
    endpoints = (
        corpus.table("works_referenced_works")
        .distinct()
        .selectExpr(
            "stack(2, work_id, 'citing', referenced_work_id, 'cited') AS (work_id, role)",
            "NULL AS stated",
        )
    )
    return (
        endpoints.union(
            corpus.table("works").selectExpr("id", "'listed'", "cited_by_count")
        )
        .groupBy("work_id")
        .agg(
            expr("any(role = 'listed') AS in_works"),
            expr("count_if(role = 'cited') AS citing_works"),
            expr("count_if(role = 'citing') AS referenced_works"),
            F.max("stated").alias("stated_citations"),
        )
    )


def retracted_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works that cite retracted works, with the count and share of their references that are retracted."""
    corpus = Corpus(spark, data_dir)
    references = _read_citations(spark, data_dir)
    candidate_ids = corpus.table("works").filter("is_retracted").select("id")
    retracted = (
        corpus.top("works", "is_retracted", among=candidate_ids)
        .filter("is_retracted")
        .select("id")
    )

    def count_references(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("work_id").agg(
            count_distinct("referenced_work_id").alias(alias)
        )

    citing = materialize_for_reuse(
        count_references(
            rows_matching(references, "referenced_work_id", retracted),
            "retracted_references",
        )
    )
    totals = count_references(
        rows_matching(references, "work_id", citing.select("work_id")),
        "reference_count",
    )
    return citing.join(totals, "work_id").selectExpr(
        "*", "retracted_references / reference_count AS retracted_share"
    )


def cocitation_pairs(
    spark: SparkSession, data_dir: str, at_least: int = 3
) -> DataFrame:
    """Return work pairs co-cited ``at_least`` times or more, with the cosine similarity of their citing-work sets."""
    pairs = overlapping_sets(
        _read_citations(spark, data_dir).select("referenced_work_id", "work_id"),
        at_least,
    )
    return pairs.selectExpr(
        "a AS work_a",
        "b AS work_b",
        "shared AS cocitations",
        "shared / sqrt(double(size_a) * size_b) AS similarity",
    )


def bibliographic_coupling(
    spark: SparkSession, data_dir: str, at_least: int = 3
) -> DataFrame:
    """Return work pairs sharing ``at_least`` references or more, with the Jaccard index of their reference sets."""
    pairs = overlapping_sets(_read_citations(spark, data_dir), at_least)
    return pairs.selectExpr(
        "a AS work_a",
        "b AS work_b",
        "shared AS shared_references",
        "shared / (size_a + size_b - shared) AS overlap",
    )


def citation_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every work in the citation graph. The scores sum to 1."""
    references = Corpus(spark, data_dir).table("works_referenced_works")
    return page_rank(references, iterations, damping).toDF("work_id", "score")


def citation_communities(
    spark: SparkSession, data_dir: str, min_gain: float = 0.001
) -> DataFrame:
    """Detect communities of works that cite each other far more often than expected by chance.

    A community takes the id of its highest-degree work. ``links`` counts the works that a work cites or is cited by.
    Iteration continues while each step improves modularity by at least ``min_gain``.
    """
    members = find_communities(
        Corpus(spark, data_dir).table("works_referenced_works"), min_gain
    )
    communities = members.groupBy("community").agg(
        expr("min_by(node, struct(-degree, node)) AS community_id"),
        count("*").alias("community_size"),
    )
    return skew_join(members, communities, "community").selectExpr(
        "node AS work_id", "community_id", "community_size", "degree AS links"
    )


def _read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Corpus(spark, data_dir)
        .table("works_referenced_works")
        .filter("work_id != referenced_work_id")
    )


def _report(
    corpus: Corpus, output: str | None, works: Ids | None, with_funders: bool
) -> DataFrame:
    spark = corpus.spark
    directions = ("citing", "cited")
    flags = [
        expr(f"any(direction = '{direction}') AS is_{direction}")
        for direction in directions
    ]
    neighbours = save(
        _get_citation_neighbours(corpus, works)
        .groupBy(col("id").alias("work_id"))
        .agg(*flags)
    )
    ids = KeySet(neighbours.select("work_id"))

    for get_details in (
        _get_work_metadata,
        _collect_authorships,
        _get_venues,
        _get_open_access,
        *([_collect_funders] if with_funders else []),
    ):
        neighbours = neighbours.join(get_details(corpus, ids), "work_id", "left")
    report = save(
        neighbours.withColumnRenamed("work_id", "id")
        .withColumn("authorships", expr("coalesce(authorships, array())"))
        .withColumn(
            "funders",
            expr(
                "coalesce(funders, array())"
                if with_funders
                else "CAST(NULL AS array<string>)"
            ),
        )
        .select(*REPORT_COLUMNS)
    )
    with Warehouse(spark, output or scratch_path(spark, "report")).draft() as draft:
        draft.pinned.update(f"{direction}_works" for direction in directions)
        run_concurrently(
            spark,
            [
                partial(
                    draft.write, f"{direction}_works", report.filter(f"is_{direction}")
                )
                for direction in directions
            ],
        )
    return report


def _get_citation_neighbours(corpus: Corpus, works: Ids | None) -> DataFrame:
    seeds = KeySet(corpus.requested_ids("work", works))
    edges_by_cited = corpus.ordered_by("works_referenced_works", "referenced_work_id")
    citing = rows_matching(edges_by_cited, "referenced_work_id", seeds)
    cited = rows_matching(corpus.table("works_referenced_works"), "work_id", seeds)
    return citing.selectExpr("work_id AS id", "'citing' AS direction").union(
        cited.selectExpr("referenced_work_id", "'cited'")
    )


def _get_work_metadata(corpus: Corpus, ids: KeySet) -> DataFrame:
    works = repartition_small_input(corpus.works(among=ids), "work_id")
    return works.withColumn("abstract", abstract("abstract_inverted_index"))


def _collect_authorships(corpus: Corpus, ids: KeySet) -> DataFrame:
    authorship = struct(
        "author_id", "institution_id", "author_position", "raw_affiliation_string"
    )
    authorships = rows_matching(corpus.table("works_authorships"), "work_id", ids)
    return authorships.groupBy("work_id").agg(
        sort_array(collect_set(authorship)).alias("authorships")
    )


def _get_venues(corpus: Corpus, ids: KeySet) -> DataFrame:
    locations = corpus.top("works_primary_locations", "source_id", "pdf_url", among=ids)
    sources = corpus.catalog("sources", "display_name").toDF(
        "source_id", "source_display_name"
    )
    return SkewJoin(corpus.table("works_primary_locations"), "source_id").join(
        locations, sources, "left"
    )


def _get_open_access(corpus: Corpus, ids: KeySet) -> DataFrame:
    return corpus.top("works_open_access", "is_oa", "oa_url", among=ids)


def _collect_funders(corpus: Corpus, ids: KeySet) -> DataFrame:
    funders = rows_matching(corpus.table("works_funders"), "work_id", ids).filter(
        "funder_id != ''"
    )
    funder_names = funders.groupBy("work_id", "funder_id").agg(
        expr("min(nullif(funder_name, '')) AS name")
    )
    return funder_names.groupBy("work_id").agg(
        expr("sort_array(collect_list(coalesce(name, funder_id))) AS funders")
    )
