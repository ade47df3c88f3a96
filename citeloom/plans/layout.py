"""Rewrite tables sorted by their lookup keys.

Parquet stores min/max statistics for every row group. In a sorted table those ranges do not
overlap, so a lookup reads one row group instead of scanning them all, and a bloom filter skips
that row group too when the key is absent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from citeloom.model import CORE_TABLES, TABLES, table_named
from citeloom.model.declare import LARGE_ROW_GROUP
from citeloom.model.tables import SECONDARY_COPIES
from citeloom.operators.ordering import order_summary, range_sort
from citeloom.session import run_concurrently
from citeloom.sources.files import FileStore, literal_path
from citeloom.sources.warehouse import ROW_INDEX, Draft, Warehouse, write_parquet

SORTED = "sorted"
SKIPPED = "skipped"

# Page-level statistics let a lookup decode only this many rows of a row group per key.
PAGE_ROWS = 2_000


class ValidationError(RuntimeError):
    """Raised when a sorted table does not match its source or is out of order."""


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: sort keys, rows per row group, and additional bloom filter columns."""

    keys: tuple[str, ...]
    row_group_rows: int = LARGE_ROW_GROUP
    searched_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.row_group_rows < 1:
            raise ValueError("a row group needs at least one row")

    @classmethod
    def of(cls, name: str, row_group_rows: int | None = None) -> TableLayout:
        table = table_named(name)
        rows_per_group = (
            table.row_group_rows if row_group_rows is None else row_group_rows
        )
        return cls(table.sort_keys, rows_per_group, table.searched_by)

    def arrange(self, scan_df: DataFrame) -> DataFrame:
        """Sort a Parquet scan, or a table read with its row index, by the sort keys with nulls last.

        The row index is the tiebreaker, so rows with the same key can span multiple files.
        """
        if ROW_INDEX not in scan_df.columns:
            scan_df = scan_df.selectExpr("*", f"_metadata.row_index AS {ROW_INDEX}")
        return range_sort(
            scan_df, [asc_nulls_last(key) for key in (*self.keys, ROW_INDEX)]
        ).drop(ROW_INDEX)

    def parquet_options(self) -> dict[str, object]:
        options = {
            "parquet.block.row.count.limit": self.row_group_rows,
            "parquet.page.row.count.limit": PAGE_ROWS,
            "maxRecordsPerFile": 0,
        }
        for column in (self.keys[0], *self.searched_by):
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{column}"] = self.row_group_rows
            # Parquet omits the bloom filter for a fully dictionary-encoded column.
            options[f"parquet.enable.dictionary#{column}"] = False
        return options

    def write(self, draft: Draft, name: str, scan_df: DataFrame) -> None:
        draft.write(name, self.arrange(scan_df), self.parquet_options())


def sort_folder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    only: str | Sequence[str] | None = None,
    row_group_rows: int | None = None,
    pinned: bool = False,
    workers: int = 8,
    before_publish: Callable[[str], None] | None = None,
) -> dict[str, str]:
    """Sort the tables in ``source`` into ``output``, or in place, and return each table's status.

    Each table is published as soon as it is complete. Tables missing from the folder are skipped.

    Args:
        only: the table or tables to sort.
        row_group_rows: rows per row group, overriding each table's default of 100,000 or 50,000.
        pinned: keep each sorted table at ``<table>.parquet`` from now on, for other engines to read.
        before_publish: called with each table's name after it is written; raising discards the write.
    """
    source_warehouse = _open_existing_warehouse(spark, source)
    target_warehouse = source_warehouse if output is None else Warehouse(spark, output)
    if only is None:
        only = [
            name
            for name, table in TABLES.items()
            if table in CORE_TABLES or name in source_warehouse
        ]
    layouts = {
        name: TableLayout.of(name, row_group_rows)
        for name in ([only] if isinstance(only, str) else only)
    }

    def sort_table(name: str) -> None:
        with target_warehouse.draft() as draft:
            draft.pinned.update([name] if pinned else [])
            layouts[name].write(
                draft, name, source_warehouse.read(name, with_row_index=True)
            )
            if before_publish:
                before_publish(name)

    run_concurrently(
        spark,
        [partial(sort_table, name) for name in layouts if name in source_warehouse],
        workers,
    )
    return {name: SORTED if name in source_warehouse else SKIPPED for name in layouts}


def write_secondary_copy(
    spark: SparkSession, source: str, copy_name: str, output: str | None = None
) -> DataFrame:
    """Write one of :data:`SECONDARY_COPIES` to the source warehouse, or to ``output``, and return it.

    Lookups use a copy stored in the same warehouse as its base table until that table is rewritten.
    """
    if copy_name not in SECONDARY_COPIES:
        raise ValueError(
            f"unknown copy {copy_name!r}; the copies are {', '.join(SECONDARY_COPIES)}"
        )
    table_name, sort_keys = SECONDARY_COPIES[copy_name]
    source_warehouse = _open_existing_warehouse(spark, source)
    target_warehouse = source_warehouse if output is None else Warehouse(spark, output)
    with target_warehouse.draft() as draft:
        TableLayout(sort_keys).write(
            draft, copy_name, source_warehouse.read(table_name, with_row_index=True)
        )
        draft.notes[copy_name] = (
            source_warehouse.version_of(table_name)
            if target_warehouse.root == source_warehouse.root
            else None
        )
    return target_warehouse.read(copy_name)


def sort_and_promote(
    production: Warehouse,
    table_name: str,
    staging_root: str,
    row_group_rows: int | None = None,
) -> None:
    """Write a sorted table under ``staging_root``, validate it, and then promote it to production.

    A staged table that fails validation is left in place for inspection. ``staging_root`` must be
    on the same file store as the warehouse.
    """
    layout = TableLayout.of(table_name, row_group_rows)
    indexed_df = production.read(table_name, with_row_index=True)
    source_df = indexed_df.drop(ROW_INDEX)
    staging_folder = FileStore(production.spark, staging_root).new_folder(table_name)
    with production.draft() as draft:
        try:
            write_parquet(
                layout.arrange(indexed_df),
                staging_folder.path,
                layout.parquet_options(),
            )
        except BaseException:
            staging_folder.remove()
            raise
        validate_sorted(
            source_df,
            production.spark.read.parquet(literal_path(staging_folder.path)),
            layout.keys,
        )
        draft.adopt(table_name, staging_folder.path, source_df.schema)


def validate_sorted(
    source: DataFrame, candidate: DataFrame, sort_keys: Sequence[str]
) -> None:
    """Raise unless the ``candidate`` scan is sorted and has the schema and rows of ``source``, including duplicates."""
    if candidate.dtypes != source.dtypes:
        raise ValidationError(
            f"the columns changed from {source.dtypes} to {candidate.dtypes}"
        )

    def hash_rows_with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(
            "unhex(sha2(to_json(struct(*)), 256)) AS digest", f"{sign} AS sign"
        )

    count_diff_df = (
        hash_rows_with_sign(source, 1)
        .union(hash_rows_with_sign(candidate, -1))
        .groupBy("digest")
        .agg(F.sum("sign").alias("surplus"))
    )
    mismatch_count, order_stats = run_concurrently(
        source.sparkSession,
        [
            count_diff_df.filter("surplus != 0").count,
            lambda: order_summary(candidate, sort_keys).first(),
        ],
    )
    if mismatch_count:
        raise ValidationError(
            f"{mismatch_count} distinct rows were lost, added or repeated"
        )
    if order_stats.out_of_order:
        raise ValidationError(
            f"{order_stats.out_of_order} rows are out of order by {', '.join(sort_keys)}"
        )


def _open_existing_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse(spark, folder)
    if not warehouse.store.exists(warehouse.root):
        raise FileNotFoundError(f"the source folder {warehouse.root} does not exist")
    return warehouse
