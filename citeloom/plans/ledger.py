"""Ledger tables that track a warehouse's ingested input. Each entity has one table per ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from citeloom.model import ENTITIES
from citeloom.sources.literals import create_local_df
from citeloom.sources.mirror import LISTING_SCHEMA
from citeloom.sources.warehouse import Warehouse

# Lines that could not be parsed into valid records.
QUARANTINE = "quarantine"
# Source position of every record, including superseded ones. A refresh uses it to find the affected ids.
ORIGINS = "origins"
# Snapshot files that have been processed.
FILES = "files"

_SCHEMAS = {
    QUARANTINE: "entity string, path string, line_no bigint, reason string, line string",
    ORIGINS: "id string, path string, line_no bigint, digest bigint",
    FILES: LISTING_SCHEMA,
}


def ledger_table_name(ledger: str, entity: str) -> str:
    return f"{ledger}_{entity}"


def read_ledger(warehouse: Warehouse, ledger: str) -> DataFrame:
    """Union a ledger's tables across all entities, or return an empty DataFrame if none exist."""
    table_names = [
        name
        for name in (ledger_table_name(ledger, entity) for entity in ENTITIES)
        if name in warehouse
    ]
    if not table_names:
        return create_local_df(warehouse.spark, [], _SCHEMAS[ledger])
    return reduce(DataFrame.unionByName, map(warehouse.read, table_names))
