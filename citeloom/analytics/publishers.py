"""Publisher ownership hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from citeloom.operators.graphs import resolve_roots
from citeloom.operators.joins import skew_join
from citeloom.sources.corpus import Corpus
from citeloom.sources.scratch import save


def publisher_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's root and depth in the hierarchy, with its family's publisher and work counts.

    A publisher in or below a parent cycle has no root, so all four columns are null.
    """
    publishers = save(
        Corpus(spark, data_dir).catalog("publishers", "parent_publisher", "works_count")
    )
    hierarchy = resolve_roots(publishers.select("id", "parent_publisher")).toDF(
        "id", "root_id", "depth"
    )
    families = (
        hierarchy.join(publishers, "id")
        .groupBy("root_id")
        .agg(
            count("*").alias("family_size"),
            expr("sum(coalesce(works_count, 0)) AS family_works"),
        )
    )
    return publishers.join(
        skew_join(hierarchy, families, "root_id"), "id", "left"
    ).selectExpr(
        "id AS publisher_id", "root_id", "depth", "family_size", "family_works"
    )
