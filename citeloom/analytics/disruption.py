"""Disruption index: whether later works cite a work instead of its references, or together with them.

The score is the CD index of Funk and Owen-Smith ("A dynamic network measure of technological change", 2017).
The expensive step is counting the later works that share any reference with the focal work, because a self-join
would generate every pair of works citing a highly cited one. To avoid this, the most cited references (*hubs*) are
assigned one bit each, and each work stores the hubs it cites as a bitmask. Works sharing a hub are counted from
pre-aggregated groups, and only non-hub references are joined pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
)

from citeloom.operators.joins import SkewJoin, join_many_to_many, skew_join
from citeloom.operators.sizing import repartition_small_input
from citeloom.sources.corpus import Corpus
from citeloom.sources.files import ManagedFolder
from citeloom.sources.literals import create_local_df
from citeloom.sources.scratch import save, scratch_folder

# Number of bits in a bigint, excluding the sign bit.
MASK_BITS = 63


def disruption_index(
    spark: SparkSession, data_dir: str, years: int = 5, hubs: int = MASK_BITS
) -> DataFrame:
    """Compute the disruption index of every work that has a publication year.

    A work's *followers* are the works published in the next ``years`` years that cite it, its references, or both.
    ``disruption`` ranges from -1 (all followers cite both) to 1 (all cite only the work). It is null for a work
    with no references or no followers. Self-citations and duplicate rows are ignored; references to unknown
    works are counted. The number of ``hubs`` affects only performance.
    """
    if years < 1 or not 0 <= hubs <= MASK_BITS:
        raise ValueError(f"years must be positive, and hubs from 0 to {MASK_BITS}")
    corpus = Corpus(spark, data_dir)
    references = corpus.table("works_referenced_works")
    with scratch_folder(spark, "disruption") as folder:
        dated_works = (
            corpus.works("publication_year")
            .dropna()
            .withColumn("code", monotonically_increasing_id())
        )
        dated_works = save(
            dated_works.withColumn("year", col("publication_year").cast("long")), folder
        )
        valid_refs = references.filter("work_id != referenced_work_id").selectExpr(
            "work_id", "referenced_work_id AS cited"
        )
        encoded_refs = (
            SkewJoin(references, "work_id")
            .join(valid_refs.distinct(), dated_works)
            .select("code", "year", "cited")
        )
        refs_with_bits = _with_hub_bits(save(encoded_refs, folder), hubs)

        ref_stats = refs_with_bits.groupBy("code").agg(
            count("*").alias("reference_count"), bit_or("bit").alias("mask")
        )
        works = save(
            dated_works.join(ref_stats, "code", "left").fillna(
                0, ["reference_count", "mask"]
            ),
            folder,
        )
        citations = save(
            skew_join(refs_with_bits, works.select("code", "mask"), "code"), folder
        )

        follower_counts = (
            works.join(
                _count_followers_via_hubs(citations, years, folder), "code", "left"
            )
            .join(_count_followers_pairwise(works, citations, years), "code", "left")
            .fillna(0, ["by_hubs", "by_others", "citing_work_only", "citing_both"])
            .withColumn(
                "citing_references_only", expr("by_hubs + by_others - citing_both")
            )
        )
        count_columns = ["citing_work_only", "citing_both", "citing_references_only"]
        score_expr = f"if(reference_count > 0, try_divide(citing_work_only - citing_both, {' + '.join(count_columns)}), NULL)"
        columns = [
            "work_id",
            "publication_year",
            "reference_count",
            *count_columns,
            f"{score_expr} AS disruption",
        ]
        return save(follower_counts.selectExpr(*columns))


def _with_hub_bits(citations: DataFrame, hubs: int) -> DataFrame:
    """Add the cited work's hub ``bit``. More highly cited hubs get lower bits, and non-hubs get 0."""
    most_cited = (
        citations.groupBy("cited").count().orderBy(desc("count"), "cited").take(hubs)
    )
    hub_bits = [(row.cited, 1 << rank) for rank, row in enumerate(most_cited)]
    lookup = create_local_df(
        citations.sparkSession, hub_bits, "cited string, bit bigint"
    )
    return citations.join(broadcast(lookup), "cited", "left").fillna(0, ["bit"])


def _explode_citation_years(years: int) -> str:
    return f"explode(sequence(year + 1, year + {years})) AS their_year"


def _count_followers_via_hubs(
    citations: DataFrame, years: int, folder: ManagedFolder
) -> DataFrame:
    """Count the followers that share a hub with each work, as ``by_hubs``.

    Each follower is counted once, at the most cited hub the two works share. Among the works citing a hub, only
    the year and the higher-ranked hubs therefore matter, so works are grouped by these before the join. The top
    hub has one group per year.
    """
    group_keys = ["bit", "year", "commoner"]
    hub_citations = (
        citations.filter("bit != 0")
        .withColumn("commoner", expr("mask & (bit - 1)"))
        .select("code", *group_keys)
    )
    group_counts = save(hub_citations.groupBy(*group_keys).count(), folder)
    focal_groups = group_counts.selectExpr(*group_keys, _explode_citation_years(years))
    follower_groups = group_counts.selectExpr(
        "bit", "year AS their_year", "commoner AS their_commoner", "count"
    )
    group_pairs = join_many_to_many(
        focal_groups, follower_groups, "bit", "their_year"
    ).filter("commoner & their_commoner = 0")
    follower_counts = save(
        group_pairs.groupBy(*group_keys).agg(F.sum("count").alias("followers")), folder
    )
    return (
        skew_join(hub_citations, follower_counts, *group_keys)
        .groupBy("code")
        .agg(F.sum("followers").alias("by_hubs"))
    )


def _count_followers_pairwise(
    works: DataFrame, citations: DataFrame, years: int
) -> DataFrame:
    """Count the followers that cite each work, as ``citing_work_only`` and ``citing_both``.

    ``by_others`` counts the followers that share a reference with the work but no hub.
    """
    follower_columns = [
        "cited",
        "code AS follower",
        "year AS their_year",
        "mask AS their_mask",
    ]
    shares_hub = "mask & their_mask != 0"

    non_hub_citations = citations.filter("bit = 0")
    focal_refs = repartition_small_input(
        non_hub_citations, "code", effort=10
    ).selectExpr("cited", "code", "mask", _explode_citation_years(years))
    shared_ref_pairs = join_many_to_many(
        focal_refs,
        non_hub_citations.selectExpr(*follower_columns),
        "cited",
        "their_year",
    )
    shared_ref_pairs = shared_ref_pairs.filter(f"NOT ({shares_hub})").selectExpr(
        "code", "follower", "false", "false", "true"
    )

    focal_works = works.selectExpr("work_id AS cited", "code", "year", "mask")
    direct_citations = skew_join(
        citations.selectExpr(*follower_columns), focal_works, "cited"
    )
    direct_citations = direct_citations.filter(
        f"their_year - year BETWEEN 1 AND {years}"
    )
    direct_citations = direct_citations.selectExpr(
        "code", "follower", "true AS cites", f"{shares_hub} AS hub", "false AS other"
    )

    flag_aggs = [bool_or(flag).alias(flag) for flag in ("cites", "hub", "other")]
    pairs = (
        direct_citations.union(shared_ref_pairs)
        .groupBy("code", "follower")
        .agg(*flag_aggs)
    )
    return pairs.groupBy("code").agg(
        expr("count_if(cites AND NOT (hub OR other)) AS citing_work_only"),
        expr("count_if(cites AND (hub OR other)) AS citing_both"),
        expr("count_if(other) AS by_others"),
    )
