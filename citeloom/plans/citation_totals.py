"""Materialized citation counts per work, updated incrementally from changed works."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from citeloom.model import TABLES
from citeloom.operators.joins import rows_matching
from citeloom.operators.sizing import materialize_for_reuse, repartition_small_input
from citeloom.operators.versions import LATEST, deduplicate_by_key
from citeloom.plans.merge import replace_rows
from citeloom.session import run_concurrently
from citeloom.sources.records import (
    SOURCE_POSITION_COLUMNS,
    filter_snapshot_files,
    filter_valid_records,
    parse_for_tables,
    flatten_records,
)
from citeloom.sources.scratch import save, scratch_folder
from citeloom.sources.warehouse import Warehouse

CITATION_TOTALS_TABLE = "citation_totals"
REFERENCES_TABLE = TABLES["works_referenced_works"]


def build_citation_totals(warehouse: Warehouse) -> None:
    """Rebuild the totals from the full references table, counting distinct citing works per cited work."""
    by_cited_work = (
        warehouse.read(REFERENCES_TABLE.name)
        .distinct()
        .groupBy(col("referenced_work_id").alias("work_id"))
    )
    with warehouse.draft() as draft:
        draft.write(
            CITATION_TOTALS_TABLE, by_cited_work.agg(count("*").alias("citations"))
        )


def update_citation_totals(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Merge newer works lines into the references table and the totals, and return the citation changes per work.

    Only the old and new references of the changed works are shuffled. Both tables are published
    together, so the update is idempotent. If another job modifies the references table, the totals
    must be rebuilt.
    """
    spark = warehouse.spark
    parsed_df = parse_for_tables(
        repartition_small_input(
            filter_snapshot_files(lines_df, ["works"]), *SOURCE_POSITION_COLUMNS
        ),
        [REFERENCES_TABLE],
    )
    with scratch_folder(spark, "citations") as folder, warehouse.draft() as draft:
        records_df = save(
            deduplicate_by_key(
                filter_valid_records(parsed_df), ["id"], SOURCE_POSITION_COLUMNS, LATEST
            ),
            folder,
        )
        changed_ids_df = materialize_for_reuse(
            records_df.selectExpr("id AS work_id"), folder
        )
        new_refs_df = flatten_records(records_df, REFERENCES_TABLE)
        old_refs_df = rows_matching(
            warehouse.read(REFERENCES_TABLE.name), "work_id", changed_ids_df
        )
        deltas_df = materialize_for_reuse(
            _count_citation_changes(old_refs_df, new_refs_df), folder
        )
        changes_df = save(
            deltas_df.join(
                rows_matching(
                    warehouse.read(CITATION_TOTALS_TABLE),
                    "work_id",
                    deltas_df.select("work_id"),
                ),
                "work_id",
                "left",
            )
            .selectExpr(
                "work_id",
                "coalesce(citations, 0) AS citations_before",
                "gained",
                "lost",
            )
            .withColumn("citations_after", expr("citations_before + gained - lost"))
        )
        totals_df = changes_df.filter("citations_after > 0").selectExpr(
            "work_id", "citations_after AS citations"
        )
        run_concurrently(
            spark,
            [
                partial(
                    replace_rows,
                    draft,
                    CITATION_TOTALS_TABLE,
                    changes_df.select("work_id"),
                    totals_df,
                ),
                partial(
                    replace_rows,
                    draft,
                    REFERENCES_TABLE.name,
                    changed_ids_df,
                    new_refs_df,
                ),
            ],
        )
    return changes_df


def _count_citation_changes(
    old_refs_df: DataFrame, new_refs_df: DataFrame
) -> DataFrame:
    combined_df = old_refs_df.withColumn("is_new", lit(False)).unionByName(
        new_refs_df.withColumn("is_new", lit(True))
    )
    pairs_df = combined_df.groupBy("work_id", "referenced_work_id").agg(
        expr("every(is_new) AS is_gained"), expr("every(NOT is_new) AS is_lost")
    )
    return (
        pairs_df.filter("is_gained OR is_lost")
        .groupBy(col("referenced_work_id").alias("work_id"))
        .agg(count_if("is_gained").alias("gained"), count_if("is_lost").alias("lost"))
    )
