"""Jobs that sort a data folder's tables and report the resulting row order on disk."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, min_by, when

from citeloom.model.tables import CORE_TABLES, SECONDARY_COPIES, TABLES
from citeloom.operators.joins import skew_join
from citeloom.operators.ordering import (
    order_summaries,
    stored_key_ranges,
    with_stored_position,
)
from citeloom.plans.convert import extract_tables
from citeloom.plans.layout import (
    SORTED,
    TableLayout,
    sort_and_promote,
    sort_folder,
    write_secondary_copy,
)
from citeloom.plans.merge import copy_tables
from citeloom.plans.skipping import estimate_lookup_costs
from citeloom.runs.conversion import YEAR_TABLES, resolve_output_folder, union_tables
from citeloom.session import run_concurrently
from citeloom.sources.corpus import Corpus
from citeloom.sources.files import ManagedFolder
from citeloom.sources.literals import create_local_df
from citeloom.sources.scratch import save, scratch_folder
from citeloom.sources.task_files import row_groups
from citeloom.sources.warehouse import Warehouse, data_files

# Lookup patterns that the layouts optimize for: (table, request kind, preferred sort keys).
LOOKUPS = (
    ("works", "work", ("id",)),
    ("works_authorships", "work", ("work_id", "author_id")),
    ("works_authorships", "author", ("author_id", "work_id")),
)


def sort_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sorted copy of each core table to the output folder and verify its sort order."""
    output = resolve_output_folder(spark, output)
    statuses = sort_folder(
        spark, data_dir, output, only=[table.name for table in CORE_TABLES], pinned=True
    )
    warehouse = Warehouse(spark, output)
    scans = {
        name: (warehouse.read(name), TABLES[name].sort_keys)
        for name in statuses
        if statuses[name] == SORTED
    }
    status_df = create_local_df(
        spark, statuses.items(), "table_name string, status string"
    )
    summary_schema = "table_name string, row_count bigint, first_key string, last_key string, out_of_order bigint"
    return status_df.join(
        order_summaries(scans) if scans else create_local_df(spark, [], summary_schema),
        "table_name",
        "left",
    )


def sort_validate_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage, validate and promote a sorted copy of works; return each row with its id's first stored position."""
    production = copy_tables(
        Warehouse(spark, data_dir),
        resolve_output_folder(spark, output),
        ["works"],
        pinned=True,
    )
    sort_and_promote(production, "works", f"{production.root}/_trial")
    works = production.read("works")
    return skew_join(
        works, stored_key_ranges(works, ["id"]).select("id", "first_position"), "id"
    )


def sort_year_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert and sort the five yearly-count tables, and return the stored row range per entity and year."""
    output = resolve_output_folder(spark, output)
    with scratch_folder(spark, "unsorted") as unsorted_folder:
        extract_tables(
            Corpus(spark, data_dir).lines(), unsorted_folder.path, YEAR_TABLES
        )
        sort_folder(spark, unsorted_folder.path, output)
    warehouse = Warehouse(spark, output)

    def get_key_ranges(name: str) -> DataFrame:
        return stored_key_ranges(
            warehouse.read(name), TABLES[name].sort_keys
        ).selectExpr(
            f"'{name}' AS table_name",
            f"{TABLES[name].key} AS entity_id",
            "year",
            "first_position",
            "row_count",
        )

    return union_tables(
        run_concurrently(spark, [partial(get_key_ranges, name) for name in YEAR_TABLES])
    )


def sort_authorships_by_author(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the authorships sorted by author and return each author's row range."""
    return _secondary_copy_key_ranges(
        spark, data_dir, output, "works_authorships_by_author"
    )


def sort_references_by_cited(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the citations sorted by cited work and return each cited work's row range."""
    return _secondary_copy_key_ranges(
        spark, data_dir, output, "works_referenced_works_by_cited"
    )


def sort_skipping_report(
    spark: SparkSession, data_dir: str, row_group_rows: int | None = None
) -> DataFrame:
    """Report the scan cost of the requested lookups on each table as stored (``before``) and sorted (``after``).

    ``share_read`` is the fraction of a table's rows that the average lookup reads after row group pruning.
    ``sort_advised`` is true if sorting alone would at least halve that fraction.

    The trial layout matches what ``sort`` would write with the same ``row_group_rows``. If that differs from the
    table's default, the current order is also measured at that row group size (``regrouped``), so that gains from
    smaller row groups are not attributed to sorting.
    """
    corpus = Corpus(spark, data_dir)
    group_keys = ["table_name", "lookup_column", "layout"]

    def measure_layouts(
        folder: ManagedFolder, name: str, kind: str, sort_keys: tuple[str, ...]
    ) -> list[tuple[DataFrame, DataFrame]]:
        stored_df = corpus.ordered_by(name, sort_keys[0])
        default_row_group_rows = TABLES[name].row_group_rows
        layout = TableLayout(sort_keys, row_group_rows or default_row_group_rows)
        trial_warehouse = Warehouse(spark, f"{folder.path}/{sort_keys[0]}")
        with trial_warehouse.draft() as draft:
            layout.write(
                draft, "after", corpus.warehouse.read(name, with_row_index=True)
            )
            if layout.row_group_rows != default_row_group_rows:
                draft.write("regrouped", stored_df, layout.parquet_options())
        scans = {"before": stored_df} | {
            label: trial_warehouse.read(label) for label in trial_warehouse.tables
        }
        lookup_keys = corpus.requested_ids(kind).toDF("key")
        measurements = []
        for label, scan in scans.items():
            label_columns = {
                column: lit(value)
                for column, value in zip(group_keys, (name, sort_keys[0], label))
            }
            row_group_stats = row_groups(spark, data_files(scan), sort_keys[0])
            measurements.append(
                (
                    row_group_stats.withColumns(label_columns),
                    lookup_keys.withColumns(label_columns),
                )
            )
        return measurements

    with scratch_folder(spark, "trial") as folder:
        measurements = run_concurrently(
            spark, [partial(measure_layouts, folder, *lookup) for lookup in LOOKUPS]
        )
        row_group_stats, lookup_keys = (
            union_tables(dfs) for dfs in zip(*chain(*measurements))
        )
        costs = estimate_lookup_costs(save(row_group_stats), lookup_keys, group_keys)

    def get_rows_read(layout: str) -> Column:
        return F.max(when(col("layout") == layout, col("rows_read"))).over(
            Window.partitionBy(*group_keys[:2])
        )

    baseline_rows_read = coalesce(get_rows_read("regrouped"), get_rows_read("before"))
    return (
        costs.join(
            lookup_keys.groupBy(*group_keys).agg(count("*").alias("lookups")),
            group_keys,
            "left",
        )
        .fillna(0, ["lookups"])
        .withColumn("share_read", expr("try_divide(rows_read / row_count, lookups)"))
        .withColumn(
            "sort_advised",
            (baseline_rows_read > 0)
            & (baseline_rows_read >= 2 * get_rows_read("after")),
        )
    )


def _secondary_copy_key_ranges(
    spark: SparkSession, data_dir: str, output: str | None, copy: str
) -> DataFrame:
    _, sort_keys = SECONDARY_COPIES[copy]
    positions_df = with_stored_position(
        write_secondary_copy(
            spark, data_dir, copy, resolve_output_folder(spark, output)
        )
    )
    return positions_df.groupBy(sort_keys[0]).agg(
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        min_by("work_id", "position").alias("first_work_id"),
        max_by("work_id", "position").alias("last_work_id"),
    )
