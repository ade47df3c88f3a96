"""Graph-wide queries on the co-authorship network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from citeloom.analytics.collaborators import DEFAULT_AUTHOR
from citeloom.operators.graphs import connected_components, distances_through_groups
from citeloom.operators.joins import SkewJoin, skew_join
from citeloom.operators.pairs import pairs_within
from citeloom.operators.sizing import repartition_small_input
from citeloom.sources.corpus import Corpus

# 2^12 registers give a standard error of 1.6%, and small sets are counted exactly.
REACH_SKETCH_BITS = 12


def coauthor_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-author pairs with their shared work count and strength, to which each n-author work adds 1/(n - 1)."""
    authorships = _read_authorships(spark, data_dir)
    distinct_authorships = authorships.distinct()
    team_sizes = (
        distinct_authorships.groupBy("work_id")
        .agg(count("*").alias("team_size"))
        .filter("team_size > 1")
    )
    with_team_size = SkewJoin(authorships, "work_id").join(
        distinct_authorships, team_sizes
    )
    return (
        pairs_within(
            with_team_size, "work_id", "author_id", "team_size", carry=["team_size"]
        )
        .groupBy(col("a").alias("author_a"), col("b").alias("author_b"))
        .agg(
            count("*").alias("shared_works"),
            expr("sum(1 / (team_size - 1)) AS strength"),
        )
    )


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph, each identified by its minimum author id."""
    authorships = _read_authorships(spark, data_dir)
    # Linking a work's authors to one anchor author gives the same components as linking every pair.
    anchors = authorships.groupBy("work_id").agg(F.min("author_id").alias("anchor"))
    labels = connected_components(
        skew_join(authorships, anchors, "work_id").select("author_id", "anchor")
    )
    components = labels.groupBy("component").agg(
        F.min("node").alias("least_id"), count("*").alias("size")
    )
    author_components = skew_join(labels, components, "component").withColumnRenamed(
        "node", "author_id"
    )
    return (
        authorships.select("author_id")
        .distinct()
        .join(author_components, "author_id", "left")
        .selectExpr(
            "author_id",
            "coalesce(least_id, author_id) AS component_id",
            "coalesce(size, 1) AS component_size",
        )
    )


def collaboration_distance(
    spark: SparkSession, data_dir: str, author_id: str = DEFAULT_AUTHOR
) -> DataFrame:
    """Return each author's shortest-path distance from ``author_id`` and their predecessor on that path.

    Ties between predecessors are broken by minimum id. Both columns are null for unreachable authors.
    """
    authorships = _read_authorships(spark, data_dir)
    distances = distances_through_groups(
        authorships, Corpus(spark, data_dir).full_id(author_id)
    )
    all_authors = authorships.select("author_id").distinct()
    return all_authors.join(
        distances.toDF("author_id", "distance", "via_author_id"), "author_id", "left"
    )


def approx_author_reach(
    spark: SparkSession, data_dir: str, steps: int = 2
) -> DataFrame:
    """Estimate the number of authors within ``steps`` hops of each author, including that author.

    Fixed-size HyperLogLog sketches are propagated between authors and works, so the cost scales with the
    number of authorships rather than with neighbourhood size.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    authorships = _read_authorships(spark, data_dir)
    edges = repartition_small_input(authorships, "work_id", "author_id").distinct()
    skew_joins = {key: SkewJoin(authorships, key) for key in authorships.columns}

    def propagate(sketches: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        edge_sketches = skew_joins[src_col].join(edges, sketches, bulky=True)
        return edge_sketches.groupBy(dst_col).agg(
            hll_union_agg("sketch").alias("sketch")
        )

    author_sketch = hll_sketch_agg(xxhash64("author_id"), REACH_SKETCH_BITS)
    reach = propagate(
        authorships.groupBy("work_id").agg(author_sketch.alias("sketch")),
        "work_id",
        "author_id",
    )
    for _ in range(steps - 1):
        reach = propagate(
            propagate(reach, "author_id", "work_id"), "work_id", "author_id"
        )
    return reach.select("author_id", hll_sketch_estimate("sketch").alias("reach"))


def _read_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Corpus(spark, data_dir)
        .table("works_authorships")
        .select("work_id", "author_id")
    )
