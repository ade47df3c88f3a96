"""DuckDB reference queries for the expected results of the update jobs."""

from citeloom.model import CORE_TABLES
from citeloom.runs import conversion_sql
from citeloom.sources.corpus_sql import (
    IS_SNAPSHOT_FILE,
    classify_lines_sql,
    columns,
    statement,
    string,
    whole,
)


def _latest_records_sql(conversion_query: str) -> str:
    """Wrap a conversion query so that it reads only the latest record for each id."""
    latest_lines_sql = statement(
        "SELECT path, line_no, line FROM all_records WHERE version_no = versions"
    )
    return f"""(
        WITH winners AS MATERIALIZED ({latest_lines_sql})
        FROM (WITH snapshot_lines AS (FROM winners), catalog_lines AS (FROM winners LIMIT 0) FROM ({conversion_query})))"""


def _upsert_sql(table: str, existing_rows_query: str, conversion_query: str) -> str:
    return f"""
        WITH newer AS {_latest_records_sql(conversion_query)}
        SELECT *, if(id IN (SELECT id FROM {table}), 'updated', 'inserted') AS action FROM newer
        UNION ALL SELECT *, 'kept' FROM ({existing_rows_query}) WHERE id NOT IN (SELECT id FROM newer)"""


_CHANGED_WORKS_SQL = statement("SELECT id FROM latest_works")

SYNC_FILE_DIFF_SQL = f"""
    SELECT path, split_part(path, '/', 2) AS entity,
           CASE WHEN p.listing IS NULL THEN 'new' WHEN c.listing IS NULL THEN 'removed'
                WHEN p.size_bytes <> c.size_bytes OR p.modified_at <> c.modified_at THEN 'rewritten'
                ELSE 'unchanged' END AS change,
           p.size_bytes AS previous_bytes, c.size_bytes AS current_bytes
    FROM (FROM snapshot_files WHERE listing = 'previous') p
    FULL JOIN (FROM snapshot_files WHERE listing = 'current') c USING (path)
    WHERE {IS_SNAPSHOT_FILE}"""

REFRESH_AFTER_SYNC_SQL = statement(f"""
    WITH diff AS (SELECT path, change FROM ({SYNC_FILE_DIFF_SQL})),
    earlier AS (
        FROM (FROM all_lines JOIN diff USING (path) WHERE change = 'unchanged'
              UNION ALL
              FROM ({classify_lines_sql("retired_lines")}) JOIN diff USING (path) WHERE change IN ('rewritten', 'removed'))
        SELECT entity, id, line AS old_line WHERE status = 'record'
        QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY path DESC, line_no DESC) = 1),
    later AS (
        SELECT entity, id, path, line, doc FROM all_records JOIN diff USING (path) WHERE change <> 'removed'
        QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY path DESC, line_no DESC) = 1)
    SELECT entity, id,
           CASE WHEN old_line IS NULL THEN 'inserted' WHEN line IS NULL THEN 'deleted'
                WHEN line = old_line THEN 'unchanged' ELSE 'updated' END AS change,
           path, {columns("doc", string, "display_name")}, {columns("doc", whole, "cited_by_count")}
    FROM earlier FULL JOIN later USING (entity, id)""")


def _snapshot_query_sql(snapshot: str, query: str) -> str:
    """Wrap a query so that it reads the lines of the ``previous`` or ``current`` snapshot."""
    archived_lines_sql = (
        "(FROM snapshot_lines UNION ALL FROM catalog_lines) JOIN diff USING (path)"
    )
    lines_sql = f"FROM {archived_lines_sql} WHERE change <> 'removed'"
    if snapshot == "previous":
        retired_lines_sql = "retired_lines JOIN diff USING (path) WHERE change IN ('rewritten', 'removed')"
        lines_sql = f"FROM {archived_lines_sql} WHERE change = 'unchanged' UNION ALL FROM {retired_lines_sql}"
    return f"""(
        WITH diff AS ({SYNC_FILE_DIFF_SQL}), state AS MATERIALIZED (SELECT path, line_no, line FROM ({lines_sql}))
        FROM (WITH snapshot_lines AS (FROM state), catalog_lines AS (FROM state LIMIT 0) FROM ({query})))"""


_ROWS_PER_ID_SQL = f"""SELECT table_name, entity_id, count(*) AS row_count, min(updated_date) AS least_updated_date
                   FROM ({conversion_sql.KEYED_ROWS_SQL}) GROUP BY ALL"""

UPDATE_AFTER_CONVERSION_SQL = f"""
    SELECT table_name, entity_id, coalesce(earlier.row_count, 0) AS rows_before,
           coalesce(later.row_count, 0) AS rows_after, later.least_updated_date
    FROM {_snapshot_query_sql("previous", _ROWS_PER_ID_SQL)} earlier
    FULL JOIN {_snapshot_query_sql("current", _ROWS_PER_ID_SQL)} later USING (table_name, entity_id)"""

PUBLISH_PLAIN_TABLES_SQL = f"""
    SELECT stage, table_name, column_names, count(entity_id) AS row_count, count(DISTINCT entity_id) AS id_count,
           min(entity_id) AS least_id, max(entity_id) AS greatest_id,
           if(stage = 'sorted', 0, NULL)::BIGINT AS out_of_order
    FROM (SELECT *, unnest(['converted', 'sorted', 'refreshed']) AS stage, stage = 'refreshed' AS is_current
          FROM (VALUES {", ".join(repr((table.name, table.columns)) for table in CORE_TABLES)})
               AS declared(table_name, column_names))
    LEFT JOIN (SELECT *, false AS is_current
               FROM {_snapshot_query_sql("previous", _latest_records_sql(conversion_sql.KEYED_ROWS_SQL))}
               UNION ALL SELECT *, true
               FROM {_snapshot_query_sql("current", _latest_records_sql(conversion_sql.KEYED_ROWS_SQL))})
    USING (table_name, is_current)
    GROUP BY ALL"""

UPSERT_WORKS_SQL = _upsert_sql("works", "FROM works", conversion_sql.FLATTEN_WORKS_SQL)

UPSERT_AUTHORS_SQL = _upsert_sql(
    "authors", statement("FROM top_authors"), conversion_sql.FLATTEN_AUTHORS_SQL
)

UPSERT_WORK_CHILDREN_SQL = f"""
    WITH loaded AS (
        SELECT 'works_authorships' AS table_name, work_id FROM works_authorships
        UNION ALL SELECT 'works_referenced_works', work_id FROM works_referenced_works
        UNION ALL SELECT 'works_topics', work_id FROM works_topics
        UNION ALL SELECT 'works_primary_locations', work_id FROM works_primary_locations
        UNION ALL SELECT 'works_open_access', work_id FROM works_open_access),
    arrived AS (
        SELECT 'works_authorships' AS table_name, work_id
        FROM {_latest_records_sql(conversion_sql.FLATTEN_WORK_AUTHORSHIPS_SQL)}
        UNION ALL SELECT table_name, work_id FROM {_latest_records_sql(conversion_sql.FLATTEN_WORK_LINKS_SQL)}
        WHERE table_name = 'works_referenced_works'
        UNION ALL SELECT table_name, work_id FROM {_latest_records_sql(conversion_sql.FLATTEN_WORK_SUBJECTS_SQL)}
        WHERE table_name = 'works_topics'
        UNION ALL SELECT table_name, work_id FROM {_latest_records_sql(conversion_sql.FLATTEN_WORK_LOCATIONS_SQL)}
        WHERE table_name = 'works_primary_locations'
        UNION ALL SELECT table_name, work_id FROM {_latest_records_sql(conversion_sql.FLATTEN_WORK_BIBLIO_ACCESS_SQL)}
        WHERE table_name = 'works_open_access')
    SELECT table_name, work_id, count(*) FILTER (was_there) AS rows_before, count(*) FILTER (is_there) AS rows_after
    FROM (SELECT *, true AS was_there, work_id NOT IN ({_CHANGED_WORKS_SQL}) AS is_there FROM loaded
          UNION ALL SELECT *, false, true FROM arrived)
    GROUP BY ALL"""

REFRESH_CITATION_COUNTS_SQL = f"""
    WITH earlier AS (SELECT DISTINCT work_id AS citing, referenced_work_id AS work_id FROM works_referenced_works),
    later AS (
        FROM earlier WHERE citing NOT IN ({_CHANGED_WORKS_SQL})
        UNION SELECT work_id, target_id FROM {_latest_records_sql(conversion_sql.FLATTEN_WORK_LINKS_SQL)}
        WHERE table_name = 'works_referenced_works')
    SELECT work_id, count(earlier.citing) AS citations_before, count(*) - count(earlier.citing) AS gained,
           count(*) - count(later.citing) AS lost, count(later.citing) AS citations_after
    FROM earlier FULL JOIN later USING (citing, work_id)
    GROUP BY work_id HAVING gained + lost > 0"""
