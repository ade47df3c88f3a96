"""Shared helpers for the ``*_sql`` modules, the DuckDB reference implementations of each query.

The SQL is deliberately naive and shares no logic with the Spark code, so tests can compare the two
independently. It reads a data folder's tables as views of the same names. No job runs these queries.
"""

from __future__ import annotations

import re

_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def at(path: str) -> str:
    """Build SQL that extracts the JSON at ``column.key.key``, using the last value of a duplicate key."""
    expr, *keys = path.split(".")
    for key in keys:
        expr = f"json_extract({expr}, '$.*')[-list_position(list_reverse(json_keys({expr})), '{key}')]"
    return expr


def string(path: str) -> str:
    return f"json_extract_string({at(path)}, '$')"


def whole(path: str, sql_type: str = "INT") -> str:
    return f"""CASE WHEN json_type({at(path)}) = 'BOOLEAN' THEN ({string(path)} = 'true')::{sql_type}
        WHEN regexp_full_match({string(path)}, {_NUMBER_PATTERN})
        THEN try_cast(trunc(try_cast({string(path)} AS DECIMAL(38, 18))) AS {sql_type}) END"""


def long(path: str) -> str:
    return whole(path, "BIGINT")


def real(path: str) -> str:
    float_expr = f"try_cast({string(path)} AS FLOAT)"
    return f"CASE WHEN regexp_full_match({string(path)}, {_NUMBER_PATTERN}) AND isfinite({float_expr}) THEN {float_expr} END"


def flag(path: str) -> str:
    return f"CASE WHEN {string(path)} IN ('true', '1') THEN true WHEN {string(path)} IN ('false', '0') THEN false END"


def json_text(path: str) -> str:
    return f"coalesce({at(path)}::VARCHAR, 'null')"


def escaped_json_text(path: str) -> str:
    """Build SQL for JSON text with characters above U+FFFF escaped inside arrays and objects.

    This matches Spark's output when it copies an array or object in source order.
    """
    text_expr = json_text(path)
    non_bmp_chars = rf"if(left({text_expr}, 1) IN ('[', '{{'), regexp_extract_all({text_expr}, '[^\x00-\x{{FFFF}}]'), [])"
    surrogate_pair = (
        r"printf('\u%04X\u%04X', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)"
    )
    return f"list_reduce({non_bmp_chars}, lambda so_far, c: replace(so_far, c, {surrogate_pair}), {text_expr})"


def items(path: str) -> str:
    """Build SQL that extracts the non-null elements of a JSON array."""
    return f"list_filter(coalesce(json_extract({at(path)}, '$[*]'), []), lambda x: json_type(x) <> 'NULL')"


def has_keys(path: str) -> str:
    return f"len(json_keys({at(path)})) > 0"


def columns(source: str, extractor, names: str) -> str:
    """Build a select list that extracts each of the space-separated ``names`` from the JSON object ``source``."""
    return ", ".join(
        f"{extractor(f'{source}.{name}')} AS {name}" for name in names.split()
    )


def normalize_identifier_sql(identifier: str, prefix: str) -> str:
    lowercased = f"translate({identifier}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"nullif(if(starts_with({lowercased}, {prefix}), substr({lowercased}, length({prefix}) + 1), {lowercased}), '')"


def parse_date_sql(text_expr: str) -> str:
    is_iso_date = rf"regexp_full_match({text_expr}, '\d\d\d\d-\d\d-\d\d') AND {text_expr} > '0001'"
    return f"if({is_iso_date}, try_cast({text_expr} AS DATE), NULL)"


IS_SNAPSHOT_FILE = r"regexp_full_match(path, 'data/(works|authors|topics|concepts|institutions|publishers|sources)/[^/]+/[^/]+\.gz')"


def classify_lines_sql(relation: str) -> str:
    """Build a query that returns snapshot lines with their entity, JSON document, ID and status."""
    return rf"""
        SELECT *, CASE WHEN regexp_full_match(line, '[ \t\r\n\v\f]*') THEN 'blank' WHEN doc IS NULL THEN 'bad_json'
                       WHEN id <> '' THEN 'record' ELSE 'no_id' END AS status
        FROM (SELECT *, {string("doc.id")} AS id
              FROM (SELECT *, split_part(path, '/', 2) AS entity,
                           if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS doc
                    FROM {relation} WHERE {IS_SNAPSHOT_FILE}))"""


def _deduplicate_sql(table: str, key: str, order_columns: str) -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in order_columns.split()
    )
    return f"FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


# Listed in dependency order: a view may only reference views defined before it.
_SHARED_VIEWS = {
    "all_lines": classify_lines_sql(
        "(FROM snapshot_lines UNION ALL FROM catalog_lines)"
    ),
    "all_records": """
        SELECT *, row_number() OVER (PARTITION BY entity, id ORDER BY path, line_no) AS version_no,
               count(*) OVER (PARTITION BY entity, id) AS versions
        FROM all_lines WHERE status = 'record'""",
    "kept_records": "FROM all_records WHERE entity IN ('works', 'authors') OR version_no = 1",
    "work_records": "FROM all_records WHERE entity = 'works'",
    "latest_works": "FROM work_records WHERE version_no = versions",
    "catalog_names": f"""
        SELECT entity, id, {columns("doc", string, "display_name country_code")} FROM kept_records
        WHERE entity NOT IN ('works', 'authors')""",
    "top_works": _deduplicate_sql(
        "works",
        "id",
        """cited_by_count doi title display_name publication_year publication_date type is_retracted is_paratext
           cited_by_api_url abstract_inverted_index language""",
    ),
    "top_authors": _deduplicate_sql(
        "authors",
        "id",
        """updated_date orcid display_name display_name_alternatives works_count cited_by_count
           last_known_institution works_api_url""",
    ),
    "top_access": _deduplicate_sql(
        "works_open_access",
        "work_id",
        "is_oa oa_status oa_url any_repository_has_fulltext",
    ),
    "top_locations": _deduplicate_sql(
        "works_primary_locations",
        "work_id",
        "source_id landing_page_url pdf_url is_oa version license",
    ),
    "full_requests": """
        SELECT *, CASE WHEN starts_with(wanted, 'https://scholar.example/') THEN wanted
                       WHEN wanted <> '' THEN 'https://scholar.example/' || wanted END AS id
        FROM lookup_requests""",
    "requested_works": "SELECT DISTINCT id FROM full_requests WHERE kind = 'work' AND id IS NOT NULL",
    "requested_authors": "SELECT DISTINCT id FROM full_requests WHERE kind = 'author' AND id IS NOT NULL",
    "signatures": "SELECT DISTINCT work_id, author_id FROM works_authorships",
    "affiliations": "SELECT DISTINCT work_id, institution_id FROM works_authorships WHERE institution_id <> ''",
    "citation_pairs": "SELECT DISTINCT work_id AS citing, referenced_work_id AS cited FROM works_referenced_works",
    "proper_citations": "FROM citation_pairs WHERE citing <> cited",
    "main_fields": f"""
        SELECT work_id, {string("doc.field.id")} AS field_id
        FROM (FROM works_topics
              QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY score DESC NULLS LAST, topic_id) = 1)
        JOIN kept_records ON entity = 'topics' AND id = topic_id
        WHERE field_id <> ''""",
    "abstracts": r"""
        WITH indexes AS (
            SELECT id, json_keys(doc) AS words, json_extract(doc, '$.*') AS lists
            FROM (SELECT id, try_cast(abstract_inverted_index AS JSON) AS doc FROM top_works)
            WHERE json_type(doc) = 'OBJECT'
              AND len(list_filter(lists, lambda x: NOT coalesce(regexp_full_match(x, '\[[-0-9,]*\]'), false))) = 0),
        placed AS (
            SELECT id, word, unnest(try_cast(places AS BIGINT[])) AS place
            FROM (SELECT id, unnest(words) AS word, unnest(lists) AS places FROM indexes))
        SELECT id, coalesce(string_agg(word, ' ' ORDER BY place, word), '') AS abstract,
               count(place)::INT AS word_count
        FROM indexes LEFT JOIN placed USING (id) GROUP BY id""",
}


def statement(query: str) -> str:
    """Prepend the shared views that ``query`` depends on as materialized CTEs."""
    ctes: list[str] = []
    for name, definition in reversed(_SHARED_VIEWS.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS MATERIALIZED ({definition})")
    return f"WITH {', '.join(ctes)} FROM ({query})" if ctes else query
