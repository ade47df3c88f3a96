"""The relational model: the tables derived from a snapshot and the source field of each column."""

from citeloom.model.declare import Field, Table
from citeloom.model.tables import (
    CATALOG_ENTITIES,
    CORE_TABLES,
    ENTITIES,
    TABLES,
    table_named,
    tables_of,
)

__all__ = [
    "CATALOG_ENTITIES",
    "CORE_TABLES",
    "ENTITIES",
    "TABLES",
    "Field",
    "Table",
    "table_named",
    "tables_of",
]
