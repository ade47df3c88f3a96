"""DuckDB reference queries for the expected results of the sort jobs."""

from citeloom.model import CORE_TABLES
from citeloom.runs.conversion_sql import FLATTEN_COUNTS_BY_YEAR_SQL

_LEADING_SORT_KEYS = {
    "works": "id",
    "authors": "id",
    "works_authorships": "work_id",
    "works_referenced_works": "work_id",
    "works_topics": "work_id",
    "works_primary_locations": "work_id",
    "works_open_access": "work_id",
}


def _ranges(table: str, key: str) -> str:
    return f"""
        SELECT {key}, min(place) AS first_position, max(place) AS last_position,
               min(work_id) AS first_work_id, max(work_id) AS last_work_id
        FROM (SELECT *, row_number() OVER (ORDER BY {key}, work_id) AS place FROM {table})
        GROUP BY {key}"""


# Assumes the data folder contains the seven tables in _LEADING_SORT_KEYS.
SORT_TABLES_SQL = " UNION ALL BY NAME ".join(
    [
        f"""SELECT '{name}' AS table_name, 'sorted' AS status, count(*) AS row_count, min({key}) AS first_key,
                   max({key}) AS last_key, 0::BIGINT AS out_of_order FROM {name}"""
        for name, key in _LEADING_SORT_KEYS.items()
    ]
    + [
        f"SELECT '{table.name}' AS table_name, 'skipped' AS status"
        for table in CORE_TABLES
        if table.name not in _LEADING_SORT_KEYS
    ]
)

SORT_VALIDATE_PROMOTE_SQL = (
    "SELECT *, rank() OVER (ORDER BY id) AS first_position FROM works"
)

SORT_YEAR_TABLES_SQL = f"""
    SELECT entity || '_counts_by_year' AS table_name, entity_id, year, first_position, count(*) AS row_count
    FROM (SELECT *, rank() OVER (PARTITION BY entity ORDER BY entity_id, year NULLS LAST) AS first_position
          FROM ({FLATTEN_COUNTS_BY_YEAR_SQL}))
    GROUP BY ALL"""

SORT_AUTHORSHIPS_BY_AUTHOR_SQL = _ranges("works_authorships", "author_id")

SORT_REFERENCES_BY_CITED_SQL = _ranges("works_referenced_works", "referenced_work_id")
