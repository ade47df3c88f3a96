"""DuckDB SQL reference implementations of the data quality audits."""

from citeloom.model import TABLES
from citeloom.sources.corpus_sql import (
    normalize_identifier_sql,
    flag,
    statement,
    string,
    whole,
)

# The numeric and boolean columns of the main tables.
_TYPED_FIELDS = {
    "works": "cited_by_count publication_year is_retracted is_paratext",
    "authors": "cited_by_count works_count",
    "topics": "cited_by_count works_count",
    "concepts": "cited_by_count works_count level",
    "institutions": "cited_by_count works_count",
    "publishers": "cited_by_count works_count hierarchy_level",
    "sources": "cited_by_count works_count is_oa is_in_doaj",
}


def _coercion_audit_sql(entity: str, field: str) -> str:
    coerce = flag if field.startswith("is_") else whole
    return f"""
        SELECT '{entity}' AS entity, '{field}' AS field, count(*) FILTER (stated IS NULL) AS missing,
               count(converted) AS accepted, count(stated) FILTER (converted IS NULL) AS rejected,
               coalesce(sum(converted::INT), 0)::BIGINT AS total
        FROM (SELECT {string(f"doc.{field}")} AS stated, {coerce(f"doc.{field}")} AS converted
              FROM kept_records WHERE entity = '{entity}')"""


def _dangling_ids_sql(link: str, entity: str) -> str:
    parent_source = (
        entity
        if entity in ("works", "authors")
        else f"all_records WHERE entity = '{entity}'"
    )
    return f"""
        SELECT '{link}' AS link, count(*) AS row_count, count(*) - count({link}) AS null_rows,
               count({link}) FILTER (n IS NULL) AS dangling_rows,
               count(DISTINCT {link}) FILTER (n IS NULL) AS dangling_ids, count(*) FILTER (n > 1) AS ambiguous_rows
        FROM {link.partition(".")[0]}
        LEFT JOIN (SELECT id AS parent, count(*) AS n FROM {parent_source} GROUP BY id) ON parent = {link}"""


AUDIT_SNAPSHOT_FILES_SQL = statement(rf"""
    SELECT path, entity, count(*) AS line_count, count(*) FILTER (status = 'blank') AS blank_lines,
           count(*) FILTER (status = 'bad_json') AS bad_lines, count(*) FILTER (status = 'no_id') AS idless_lines,
           count(version_no) AS records, count(*) FILTER (version_no > 1) AS repeated_records,
           count(version_no) FILTER (
               regexp_matches({string("doc.updated_date")}, '^\d\d\d\d-\d\d-\d\d')
               AND regexp_full_match(split_part(path, '/', 3), 'updated_date=\d\d\d\d-\d\d-\d\d')
               AND left({string("doc.updated_date")}, 10) < right(split_part(path, '/', 3), 10)) AS late_records
    FROM all_lines LEFT JOIN (SELECT path, line_no, version_no FROM all_records) USING (path, line_no)
    GROUP BY ALL""")

AUDIT_VALUE_COERCION_SQL = statement(
    " UNION ALL ".join(
        _coercion_audit_sql(entity, field)
        for entity, fields in _TYPED_FIELDS.items()
        for field in fields.split()
    )
)

_DECLARED_KEYS = sorted(
    {(table.entity, key) for table in TABLES.values() for key in table.key_paths}
)


def _nested_keys_sql(parent_cte: str) -> str:
    return f"""
        SELECT entity, path, line_no, key || '.' || unnest(json_keys(item)) AS key,
               unnest(json_extract(item, '$.*')) AS value
        FROM (SELECT *, unnest(if(json_type(value) = 'ARRAY', json_extract(value, '$[*]'), [value])) AS item
              FROM {parent_cte} above
              WHERE EXISTS (FROM declared d WHERE d.entity = above.entity AND starts_with(d.key, above.key || '.')))"""


AUDIT_SCHEMA_DRIFT_SQL = statement(f"""
    WITH declared(entity, key) AS (VALUES {", ".join(map(repr, _DECLARED_KEYS))}),
    outer_keys AS (
        SELECT entity, path, line_no, unnest(json_keys(doc)) AS key, unnest(json_extract(doc, '$.*')) AS value
        FROM all_records),
    middle_keys AS ({_nested_keys_sql("outer_keys")}),
    inner_keys AS ({_nested_keys_sql("middle_keys")})
    SELECT entity, key, bool_or(path IS NULL) AS is_read, count(path) AS records, count(DISTINCT path) AS files,
           min(path) AS first_path, max(path) AS last_path
    FROM (SELECT entity, key, path, line_no FROM (FROM outer_keys UNION ALL FROM middle_keys UNION ALL FROM inner_keys)
          UNION SELECT *, NULL, NULL FROM declared)
    GROUP BY ALL""")

AUDIT_DANGLING_IDS_SQL = statement(f"""
    {_dangling_ids_sql("works_authorships.work_id", "works")}
    UNION ALL {_dangling_ids_sql("works_authorships.author_id", "authors")}
    UNION ALL {_dangling_ids_sql("works_authorships.institution_id", "institutions")}
    UNION ALL {_dangling_ids_sql("works_referenced_works.work_id", "works")}
    UNION ALL {_dangling_ids_sql("works_referenced_works.referenced_work_id", "works")}
    UNION ALL {_dangling_ids_sql("works_topics.topic_id", "topics")}
    UNION ALL {_dangling_ids_sql("works_primary_locations.source_id", "sources")}
    UNION ALL {_dangling_ids_sql("authors.last_known_institution", "institutions")}""")

WORKS_SHARING_DOI_SQL = f"""
    SELECT *, count(*) OVER same AS group_size, min(work_id) OVER same AS least_work_id
    FROM (SELECT DISTINCT {normalize_identifier_sql("doi", "'https://doi.example/'")} AS doi_key, id AS work_id FROM works)
    WHERE doi_key IS NOT NULL
    WINDOW same AS (PARTITION BY doi_key)
    QUALIFY group_size > 1"""
