"""Row-to-record lineage for tables that retain every version of a record.

The flat tables have no lineage column, so rows for the few ids with multiple records are also stored in the
``versions_<entity>`` ledger, along with their source position. The ledger has one row per such record, plus one
per row derived from that record, held in a struct named after the table. This lets a query select only the latest
record, and a refresh retract a single record, without reading any snapshot files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, struct

from citeloom.model import Table
from citeloom.sources.records import SOURCE_POSITION_COLUMNS, flatten_records

# Recorded as an entity's source once its tables have ingested records from a source other than a mirror.
MERGED = "merged"


def versions_table_name(entity: str) -> str:
    return f"versions_{entity}"


def entity_metadata_key(entity: str) -> str:
    """Return the metadata key for an entity's completed conversion (its run, options, tables and files)."""
    return f"converted_{entity}"


def source_metadata_key(entity: str) -> str:
    """Return the metadata key that holds the :func:`fingerprint` of the last ingested files, or :data:`MERGED`."""
    return f"source_{entity}"


def archive_metadata_key(entity: str) -> str:
    """Return the metadata key that holds the :func:`fingerprint` of the files in the line archive."""
    return f"archived_{entity}"


def fingerprint(files: Sequence[Row]) -> str:
    return hashlib.sha256(repr([tuple(file) for file in files]).encode()).hexdigest()


def build_version_rows(
    positions_df: DataFrame, table_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Build ledger rows for the records in ``positions_df`` from table rows with source position and ``ordinal``."""

    def pack_into_struct(name: str, df: DataFrame) -> DataFrame:
        key, *fields = df.drop(*SOURCE_POSITION_COLUMNS, "ordinal").columns
        ordinal = col("ordinal").cast("long")
        return df.select(
            col(key).alias("id"),
            *SOURCE_POSITION_COLUMNS,
            ordinal,
            struct(*fields).alias(name),
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name,
        (pack_into_struct(*item) for item in table_dfs.items()),
        positions_df.select("id", *SOURCE_POSITION_COLUMNS),
    )


def records_to_versions(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Build ledger rows from parsed records. ``records`` is scanned repeatedly, so it should be cheap to scan."""
    return build_version_rows(
        records,
        {
            table.name: flatten_records(
                records, table, True, carry=SOURCE_POSITION_COLUMNS
            )
            for table in tables
        },
    )


def versions_to_table_rows(
    versions: DataFrame, table: Table, with_ordinal: bool = False
) -> DataFrame:
    """Extract the rows of ``table`` from the given ledger rows."""
    fields = [f"{table.name}.{name}" for name in table.fields] + (
        ["ordinal"] if with_ordinal else []
    )
    return versions.filter(col(table.name).isNotNull()).selectExpr(
        f"id AS {table.key}", *fields
    )
