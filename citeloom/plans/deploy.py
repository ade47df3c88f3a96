"""End-to-end pipeline from raw snapshot files to a query result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom.analytics.collaborators import COLLABORATOR_TABLES, coauthor_counts
from citeloom.plans.convert import convert
from citeloom.plans.layout import sort_folder


def collaborators_from_snapshot(
    spark: SparkSession, snapshot: str, output: str, author_id: str
) -> DataFrame:
    """Convert and sort the tables the collaborator query needs, then return the author's coauthor counts."""
    convert(spark, snapshot, output, tables=COLLABORATOR_TABLES)
    sort_folder(spark, output)
    return coauthor_counts(spark, output, author_id)
