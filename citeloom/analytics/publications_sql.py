"""DuckDB reference SQL for the publication queries."""

from citeloom.sources.corpus_sql import (
    at,
    columns,
    flag,
    items,
    statement,
    string,
    whole,
)


def _page_number_sql(key: str) -> str:
    page = string(f"doc.biblio.{key}")
    return (
        f"if(regexp_full_match({page}, '[0-9]{{1,9}}'), try_cast({page} AS INT), NULL)"
    )


ABSTRACT_TEXT_SQL = statement(
    "SELECT id, abstract, word_count FROM top_works LEFT JOIN abstracts USING (id)"
)

OPEN_ACCESS_BY_YEAR_SQL = statement("""
    SELECT publication_year, oa_status, count(*) AS work_count, count(*) FILTER (is_oa) AS oa_count,
           count(*) FILTER (any_repository_has_fulltext) AS repository_count,
           count(*) / sum(count(*)) OVER (PARTITION BY publication_year) AS year_share
    FROM top_works LEFT JOIN top_access ON work_id = id
    GROUP BY publication_year, oa_status""")

OPEN_ACCESS_LOCATIONS_SQL = statement(
    f"""
    WITH placed AS (
        SELECT id AS work_id, doc, [p FOR p IN {items("doc.locations")} IF {string("p.source.id")} <> ''] AS places,
               if({string("doc.best_oa_location.source.id")} <> '', {at("doc.best_oa_location")}, NULL) AS best
        FROM latest_works)
    SELECT work_id, {columns("doc", string, "title")}, len(places)::INT AS location_count,
           len(free)::INT AS oa_location_count, list_sort(list_distinct(free)) AS oa_source_ids,
           nullif({string("doc.primary_location.source.id")}, '') AS primary_source_id,
           {string("best.source.id")} AS best_source_id, display_name AS best_source_name,
           {string("best.pdf_url")} AS best_pdf_url, {string("best.license")} AS best_license
    FROM (SELECT *, [{string("p.source.id")} FOR p IN places IF {flag("p.is_oa")}] AS free FROM placed)
    LEFT JOIN catalog_names ON entity = 'sources' AND id = {string("best.source.id")}"""
)

JOURNAL_ISSUES_SQL = statement(f"""
    SELECT source_id, {columns("doc.biblio", string, "volume issue")}, display_name AS source_name,
           count(*) AS work_count, min({whole("doc.publication_year")}) AS first_year,
           max({whole("doc.publication_year")}) AS last_year,
           min({_page_number_sql("first_page")}) AS first_page, max({_page_number_sql("last_page")}) AS last_page
    FROM (SELECT doc, {string("doc.primary_location.source.id")} AS source_id FROM latest_works)
    LEFT JOIN catalog_names ON entity = 'sources' AND id = source_id
    WHERE source_id <> '' AND volume <> ''
    GROUP BY ALL""")

RELATED_WORK_RECOMMENDATIONS_SQL = statement(f"""
    WITH links AS (
        SELECT DISTINCT id AS work_id, {string("item")} AS related_work_id,
               list_contains([{string("r")} FOR r IN {items("doc.referenced_works")}], related_work_id) AS already_cited
        FROM (SELECT id, doc, unnest({items("doc.related_works")}) AS item FROM latest_works)),
    described AS (
        SELECT id, {columns("doc", string, "title")}, {columns("doc", whole, "publication_year cited_by_count")}
        FROM latest_works)
    SELECT work_id, related_work_id,
           row_number() OVER (PARTITION BY work_id ORDER BY cited_by_count DESC NULLS LAST, id)::INT AS position,
           title, publication_year, cited_by_count, already_cited
    FROM links JOIN described ON id = related_work_id AND id <> work_id""")

FUNDER_OUTPUT_SQL = statement(f"""
    SELECT funder_id, min(stated_name) AS funder_name, count(*) AS work_count,
           coalesce(sum(cited_by_count), 0)::BIGINT AS citations, count(*) FILTER (is_oa) / count(*) AS oa_share
    FROM (SELECT id, {string("item.id")} AS funder_id, {columns("doc", whole, "cited_by_count")},
                 {columns("doc.open_access", flag, "is_oa")}, min({string("item.display_name")}) AS stated_name
          FROM (SELECT id, doc, unnest({items("doc.funders")}) AS item FROM latest_works)
          WHERE funder_id <> '' GROUP BY ALL)
    GROUP BY funder_id""")
