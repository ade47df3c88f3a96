"""Jobs that incrementally update a working copy of a data folder's tables from its raw line archive."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from citeloom.model import CORE_TABLES, Table
from citeloom.operators.joins import skew_join
from citeloom.operators.ordering import order_summaries
from citeloom.operators.sizing import materialize_for_join
from citeloom.operators.versions import LATEST
from citeloom.plans.citation_totals import build_citation_totals, update_citation_totals
from citeloom.plans.convert import convert
from citeloom.plans.layout import sort_folder
from citeloom.plans.merge import copy_tables, upsert
from citeloom.plans.refresh import refresh
from citeloom.runs.conversion import (
    resolve_output_folder,
    union_tables,
    summarize_latest_records,
)
from citeloom.session import run_concurrently
from citeloom.sources.corpus import Corpus
from citeloom.sources.files import literal_path
from citeloom.sources.listings import diff_listings
from citeloom.sources.literals import create_local_df
from citeloom.sources.mirror import Mirror, write_mirror
from citeloom.sources.scratch import save, scratch_folder
from citeloom.sources.warehouse import Warehouse

WORK_CHILD_TABLES = (
    "works_authorships",
    "works_referenced_works",
    "works_topics",
    "works_primary_locations",
    "works_open_access",
)


def sync_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files that the last sync added, rewrote or removed, which a refresh must read or retract."""
    corpus = Corpus(spark, data_dir)
    return diff_listings(corpus.listing("previous"), corpus.listing("current"))


def refresh_after_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the tables from the pre-sync snapshot, refresh them, and return the change type of each id."""
    with _mirrors_before_and_after_sync(Corpus(spark, data_dir)) as (previous, current):
        warehouse = convert(
            spark, previous, resolve_output_folder(spark, output), keep=LATEST
        )
        changes = refresh(current, warehouse)
    return (
        summarize_latest_records(warehouse)
        .join(changes, ["entity", "id"], "full")
        .selectExpr(
            "entity",
            "id",
            "coalesce(change, 'unchanged') AS change",
            "path",
            "display_name",
            "cited_by_count",
        )
    )


def update_after_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the pre-sync snapshot with default options, refresh it, and count rows per id before and after."""

    def count_rows_per_id(warehouse: Warehouse) -> DataFrame:
        def read_keyed_rows(table: Table) -> DataFrame:
            date_expr = (
                "updated_date"
                if "updated_date" in table.fields
                else "string(NULL) AS updated_date"
            )
            return warehouse.read(table.name).selectExpr(
                f"'{table.name}' table_name", f"{table.key} entity_id", date_expr
            )

        grouped_by_id = union_tables(list(map(read_keyed_rows, CORE_TABLES))).groupBy(
            "table_name", "entity_id"
        )
        return grouped_by_id.agg(
            count("*").alias("row_count"),
            F.min("updated_date").alias("least_updated_date"),
        )

    with _mirrors_before_and_after_sync(Corpus(spark, data_dir)) as (previous, current):
        warehouse = convert(spark, previous, resolve_output_folder(spark, output))
        counts_before = save(
            count_rows_per_id(warehouse).selectExpr(
                "table_name", "entity_id", "row_count AS rows_before"
            )
        )
        refresh(current, warehouse)
    counts_after = count_rows_per_id(warehouse).withColumnRenamed(
        "row_count", "rows_after"
    )
    return counts_before.join(counts_after, ["table_name", "entity_id"], "full").fillna(
        0, ["rows_before", "rows_after"]
    )


def publish_plain_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert, sort and refresh pinned tables, profiling them directly from their fixed Parquet paths after each stage."""
    output = resolve_output_folder(spark, output)

    def profile_tables(stage: str) -> DataFrame:
        paths = {
            table.name: literal_path(f"{output}/{table.name}.parquet")
            for table in CORE_TABLES
        }
        tables = dict(
            zip(
                paths,
                run_concurrently(
                    spark,
                    [partial(spark.read.parquet, path) for path in paths.values()],
                ),
            )
        )
        metadata_rows = [(stage, name, df.columns) for name, df in tables.items()]
        metadata_df = create_local_df(
            spark,
            metadata_rows,
            "stage string, table_name string, column_names array<string>",
        )
        keys_df = union_tables(
            [
                df.select(lit(name), df[0]).toDF("table_name", "id")
                for name, df in tables.items()
            ]
        )
        agg_exprs = (
            "count(*) row_count",
            "count(DISTINCT id) id_count",
            "min(id) least_id",
            "max(id) greatest_id",
        )
        profile_df = metadata_df.join(
            keys_df.groupBy("table_name").agg(*map(expr, agg_exprs)),
            "table_name",
            "left",
        ).fillna(0)
        if stage == "sorted":
            order_stats = order_summaries(
                {name: (df, df.columns[:1]) for name, df in tables.items()}
            )
            profile_df = profile_df.join(
                order_stats.select("table_name", "out_of_order"), "table_name", "left"
            ).fillna(0)
        return save(
            profile_df.select(
                *metadata_df.columns, *profile_df.columns[len(metadata_df.columns) :]
            )
        )

    with _mirrors_before_and_after_sync(Corpus(spark, data_dir)) as (previous, current):
        convert(spark, previous, output, keep=LATEST, pinned=True)
        converted_profile = profile_tables("converted")
        sort_folder(spark, output)
        sorted_profile = profile_tables("sorted")
        refresh(current, Warehouse(spark, output))
    return union_tables(
        [converted_profile, sorted_profile, profile_tables("refreshed")]
    )


def upsert_works(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the newer records into works and return the table with each row marked kept, updated or inserted."""
    return _upsert_main_table(Corpus(spark, data_dir), output, "works", tidy=False)


def upsert_authors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the newer records into authors and return the table, deduplicated by id and re-sorted."""
    return _upsert_main_table(Corpus(spark, data_dir), output, "authors", tidy=True)


def upsert_work_children(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the child rows of updated works, and count each work's rows before and after."""
    corpus = Corpus(spark, data_dir)
    warehouse = copy_tables(
        corpus.warehouse, resolve_output_folder(spark, output), WORK_CHILD_TABLES
    )
    upsert(warehouse, corpus.lines("works"), "works", tables=WORK_CHILD_TABLES)
    labeled_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "work_id", f"{is_after} AS is_after")
        for name in WORK_CHILD_TABLES
        for df, is_after in [(corpus.table(name), False), (warehouse.read(name), True)]
    ]
    return (
        union_tables(labeled_dfs)
        .groupBy("table_name", "work_id")
        .agg(
            expr("count_if(NOT is_after) AS rows_before"),
            expr("count_if(is_after) AS rows_after"),
        )
    )


def refresh_citation_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build citation counts, update them from the newer records, and return works whose incoming citations changed."""
    corpus = Corpus(spark, data_dir)
    warehouse = copy_tables(
        corpus.warehouse,
        resolve_output_folder(spark, output),
        ["works_referenced_works"],
    )
    build_citation_totals(warehouse)
    return update_citation_totals(warehouse, corpus.lines("works"))


@contextmanager
def _mirrors_before_and_after_sync(corpus: Corpus) -> Iterator[list[Mirror]]:
    """Yield temporary mirrors of the snapshot before and after the last sync, rebuilt from the archived lines."""
    diff = diff_listings(corpus.listing("previous"), corpus.listing("current"))

    def filter_by_file_change(lines: DataFrame, *change_types: str) -> DataFrame:
        paths = diff.filter(col("change").isin(*change_types)).select("path")
        return skew_join(
            lines.select("path", "line_no", "line"), paths, "path", how="left_semi"
        )

    retired_lines = filter_by_file_change(
        corpus.table("retired_lines"), "rewritten", "removed"
    )
    snapshots = {
        "previous": filter_by_file_change(corpus.lines(), "unchanged").union(
            retired_lines
        ),
        "current": corpus.lines(),
    }
    with scratch_folder(corpus.spark, "mirrors") as folder:
        steps = [
            partial(
                write_mirror,
                snapshots[name],
                f"{folder.path}/{name}",
                corpus.listing(name),
            )
            for name in snapshots
        ]
        yield run_concurrently(corpus.spark, steps)


def _upsert_main_table(
    corpus: Corpus, output: str | None, entity: str, tidy: bool
) -> DataFrame:
    warehouse = copy_tables(
        corpus.warehouse, resolve_output_folder(corpus.spark, output), [entity]
    )
    upserted_ids = upsert(
        warehouse, corpus.lines(entity), entity, tables=[entity], tidy=tidy
    )
    existing_ids = (
        corpus.table(entity).selectExpr("id", "'updated' AS action").distinct()
    )
    actions = materialize_for_join(
        upserted_ids.join(existing_ids, "id", "left").fillna("inserted", ["action"])
    )
    return skew_join(warehouse.read(entity), actions, "id", how="left").fillna(
        "kept", ["action"]
    )
