"""Read access to the tables of a data folder for analysis jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from citeloom import settings
from citeloom.functions.text import ensure_prefix
from citeloom.model import CATALOG_ENTITIES, ENTITIES, TABLES, Table, table_named
from citeloom.model.tables import SECONDARY_COPIES
from citeloom.operators.joins import KeySet, rows_matching, skew_join
from citeloom.operators.sizing import materialize_for_join, repartition_small_input
from citeloom.operators.versions import (
    FIRST,
    LATEST,
    max_row_per_key,
    deduplicate_by_key,
)
from citeloom.sources.listings import LISTING_COLUMNS, LISTING_SCHEMA
from citeloom.sources.literals import create_local_df
from citeloom.sources.records import (
    LINE_SCHEMA,
    SOURCE_POSITION_COLUMNS,
    filter_snapshot_files,
    filter_valid_records,
    parse_for_tables,
    flatten_records,
)
from citeloom.sources.scratch import save
from citeloom.sources.versions import (
    archive_metadata_key,
    entity_metadata_key,
    versions_to_table_rows,
    source_metadata_key,
    versions_table_name,
)
from citeloom.sources.warehouse import ROW_INDEX, Warehouse

# IDs with or without their prefix, as a sequence or a single-column DataFrame.
Ids = Sequence[str] | DataFrame

# Schemas of the optional tables stored alongside the flat tables.
SIDE_TABLE_SCHEMAS = {
    "snapshot_lines": LINE_SCHEMA,
    "catalog_lines": LINE_SCHEMA,
    "retired_lines": LINE_SCHEMA,
    "snapshot_files": f"{LISTING_SCHEMA}, listing string",
    "lookup_requests": "request_id bigint, kind string, wanted string",
}


def deduplicate_by_precedence(
    df: DataFrame, table: Table, columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by the table's key, keeping the row that ranks highest on its precedence columns."""
    extra_columns = [column for column in df.columns if column not in table.columns]
    return max_row_per_key(
        df,
        table.key,
        table.precedence + extra_columns,
        columns or [*table.fields, *extra_columns],
    )


class Corpus:
    """Reader for a data folder's flat tables, raw lines and lookup requests.

    Besides flat tables, the folder may contain a line archive with the mirror's decompressed text:
    ``snapshot_lines`` (works and authors), ``catalog_lines`` (the other entities), ``retired_lines``
    (lines replaced by the last sync) and ``snapshot_files`` (file listings before and after that sync).
    ``lookup_requests`` contains the IDs requested by analysts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, folder)

    def table(self, name: str) -> DataFrame:
        """Read a stored table with its declared schema."""
        return self.warehouse.read(
            name,
            TABLES[name].schema if name in TABLES else SIDE_TABLE_SCHEMAS.get(name),
        )

    def ordered_by(self, name: str, column: str) -> DataFrame:
        """Read a table for lookups by ``column``, preferring an up-to-date secondary copy sorted on it."""
        for copy_name, (source_table, sort_keys) in SECONDARY_COPIES.items():
            has_sorted_copy = (source_table, sort_keys[0]) == (
                name,
                column,
            ) and copy_name in self.warehouse
            if has_sorted_copy and self.warehouse.notes.get(
                copy_name
            ) == self.warehouse.version_of(name):
                return self.warehouse.read(copy_name, TABLES[name].schema)
        return self.table(name)

    def register_views(self, *names: str) -> None:
        """Register the named tables as temporary views, defaulting to all stored tables."""
        for name in names or filter(str.isidentifier, self.warehouse.tables):
            self.table(name).createOrReplaceTempView(name)

    def top(
        self, name: str, *columns: str, among: DataFrame | KeySet | None = None
    ) -> DataFrame:
        """Return the key and ``columns`` of the highest-precedence row for each ID.

        ``among`` optionally restricts the result to the IDs in its single column.
        """
        table, df = table_named(name), self.table(name)
        return deduplicate_by_precedence(
            df if among is None else rows_matching(df, table.key, among), table, columns
        )

    def works(
        self, *columns: str, among: DataFrame | KeySet | None = None
    ) -> DataFrame:
        """Return deduplicated works with ``id`` renamed to ``work_id``, the join key of the child tables."""
        return self.top("works", *columns, among=among).withColumnRenamed(
            "id", "work_id"
        )

    def catalog(
        self, name: str, *columns: str, with_ordinal: bool = False
    ) -> DataFrame:
        """Read the key and ``columns`` of a catalog table, falling back to each ID's first archived record."""
        table = table_named(name).only(columns)
        if name in self.warehouse or "catalog_lines" not in self.warehouse:
            return self._stored(table, with_ordinal)
        return materialize_for_join(
            flatten_records(self._archived_records([table], FIRST), table, with_ordinal)
        )

    def latest(
        self, columns_by_table: Mapping[str, Sequence[str]], with_ordinal: bool = False
    ) -> list[DataFrame]:
        """Return one DataFrame per entry of ``columns_by_table``, built from each ID's latest record.

        The tables must all belong to works or all to authors. Rows come from the stored tables or from a
        single pass over the line archive, whichever received the newest records. Raises ``ValueError`` if
        the stored tables contain duplicate IDs whose rows cannot be traced to a specific version.
        """
        tables = [
            table_named(name).only(columns)
            for name, columns in columns_by_table.items()
        ]
        if not self._reads_archive(tables):
            return self._latest_stored(tables, with_ordinal)
        records_df = self._archived_records(tables, LATEST)
        if len(tables) > 1:
            records_df = save(records_df)
        return [flatten_records(records_df, table, with_ordinal) for table in tables]

    def latest_version(self, name: str) -> str:
        """Return a version token that changes whenever the table's :meth:`latest` result would change."""
        return self.warehouse.version_of(
            "snapshot_lines" if self._reads_archive([TABLES[name]]) else name
        )

    def lines(self, *entities: str) -> DataFrame:
        """Read the archived snapshot lines of the given entities, defaulting to all entities."""
        entities = entities or ENTITIES
        archive_tables = sorted(
            {
                "catalog_lines" if entity in CATALOG_ENTITIES else "snapshot_lines"
                for entity in entities
            }
        )
        return filter_snapshot_files(
            reduce(DataFrame.union, map(self.table, archive_tables)), entities
        )

    def listing(self, listing_name: str) -> DataFrame:
        """Return the mirror's file listing from before (``previous``) or after (``current``) the last sync."""
        return (
            self.table("snapshot_files")
            .filter(col("listing") == listing_name)
            .select(*LISTING_COLUMNS)
        )

    def requests(self, *kinds: str) -> DataFrame:
        """Return lookup requests of the given kinds: request_id, kind, wanted and id (``wanted`` with the ID prefix)."""
        if path := settings.REQUESTS_FILE.get(self.spark):
            requests_df = self.spark.read.csv(
                path,
                SIDE_TABLE_SCHEMAS["lookup_requests"],
                header=True,
                mode="FAILFAST",
            )
        else:
            requests_df = self.table("lookup_requests")
        full_id = ensure_prefix(col("wanted"), settings.ID_PREFIX.get(self.spark))
        return requests_df.filter(col("kind").isin(*kinds)).withColumn("id", full_id)

    def requested_ids(self, kind: str, ids: Ids | None = None) -> DataFrame:
        """Return distinct prefixed IDs from ``ids`` if provided, otherwise from the requests of this ``kind``."""
        if ids is None:
            return self.requests(kind).select("id").dropna().distinct()
        if not isinstance(ids, DataFrame):
            ids = create_local_df(
                self.spark, zip([ids] if isinstance(ids, str) else ids), "id string"
            )
        full_id = ensure_prefix(col("id"), settings.ID_PREFIX.get(self.spark))
        return ids.toDF("id").select(full_id.alias("id")).dropna().distinct()

    def full_id(self, identifier: str) -> str:
        prefix = settings.ID_PREFIX.get(self.spark)
        return prefix + identifier.removeprefix(prefix)

    def _current_conversion(self, entity: str) -> dict | None:
        """Return an entity's conversion metadata, or None if it is missing or other records were ingested since."""
        metadata = self.warehouse.notes.get(entity_metadata_key(entity))
        return (
            metadata
            if metadata
            and metadata["files"]
            == self.warehouse.notes.get(source_metadata_key(entity))
            else None
        )

    def _reads_archive(self, tables: Sequence[Table]) -> bool:
        entity = tables[0].entity
        metadata = self.warehouse.notes
        conversion = self._current_conversion(entity)
        if conversion and all(table.name in conversion["tables"] for table in tables):
            return False
        return "snapshot_lines" in self.warehouse and metadata.get(
            archive_metadata_key(entity)
        ) == metadata.get(source_metadata_key(entity))

    def _latest_stored(
        self, tables: Sequence[Table], with_ordinal: bool
    ) -> list[DataFrame]:
        entity = tables[0].entity
        table_dfs = [self._stored(table, with_ordinal) for table in tables]
        metadata, duplicate_ids_df = (
            self.warehouse.notes.get(entity_metadata_key(entity)),
            None,
        )
        if metadata and (
            stale_tables := [
                table.name for table in tables if table.name not in metadata["tables"]
            ]
        ):
            raise ValueError(
                f"{', '.join(stale_tables)} was not part of the last conversion of {entity}"
            )
        if (
            metadata
            and metadata["keep"] != LATEST
            and versions_table_name(entity) in self.warehouse
        ):
            versions_df = self.warehouse.read(versions_table_name(entity))
            positions_df = versions_df.filter("ordinal IS NULL").select(
                "id", *SOURCE_POSITION_COLUMNS
            )
            duplicate_ids_df = save(
                deduplicate_by_key(
                    positions_df,
                    ["id"],
                    SOURCE_POSITION_COLUMNS,
                    LATEST,
                    count("*").alias("count"),
                )
            )
            latest_df = versions_df.join(
                duplicate_ids_df, list(SOURCE_POSITION_COLUMNS), "left_semi"
            )
            table_dfs = [
                skew_join(
                    stored_df,
                    duplicate_ids_df.selectExpr(f"id AS {table.key}"),
                    table.key,
                    how="left_anti",
                ).union(versions_to_table_rows(latest_df, table, with_ordinal))
                for table, stored_df in zip(tables, table_dfs)
            ]
        if not self._current_conversion(entity):
            duplicate_counts_df = (
                self.table(entity).groupBy("id").count().filter("count > 1")
            )
            if example := (
                duplicate_counts_df.join(duplicate_ids_df, ["id", "count"], "left_anti")
                if duplicate_ids_df
                else duplicate_counts_df
            ).first():
                raise ValueError(
                    f"{entity} holds {example['count']} records of {example.id} and does not tell which is the latest;"
                    " convert or archive the snapshot into this folder"
                )
        return table_dfs

    def _stored(self, table: Table, with_ordinal: bool) -> DataFrame:
        df = self.warehouse.read(
            table.name, TABLES[table.name].schema, with_row_index=with_ordinal
        )
        return df.selectExpr(
            *table.columns, *([f"{ROW_INDEX} AS ordinal"] if with_ordinal else [])
        )

    def _archived_records(self, tables: Sequence[Table], keep: str) -> DataFrame:
        lines_df = self.lines(tables[0].entity).drop("entity")
        if tables[0].entity not in CATALOG_ENTITIES:
            lines_df = repartition_small_input(lines_df, *SOURCE_POSITION_COLUMNS)
        return deduplicate_by_key(
            filter_valid_records(parse_for_tables(lines_df, tables)),
            ["id"],
            SOURCE_POSITION_COLUMNS,
            keep,
        )
