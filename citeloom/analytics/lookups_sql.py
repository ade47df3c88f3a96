"""DuckDB reference SQL for the lookup queries."""

from citeloom.sources.corpus_sql import (
    columns,
    normalize_identifier_sql,
    items,
    parse_date_sql,
    statement,
    string,
    whole,
)

WORK_LOOKUP_SQL = statement(f"""
    SELECT request_id, r.id AS work_id, w.id IS NOT NULL AS found, doi, title, type, publication_year,
           {parse_date_sql("publication_date")} AS published_on, cited_by_count
    FROM full_requests r LEFT JOIN top_works w ON w.id = r.id
    WHERE kind = 'work'""")

AUTHOR_LOOKUP_SQL = statement("""
    SELECT request_id, r.id AS author_id, a.id IS NOT NULL AS found, a.display_name, orcid, works_count,
           if(json_type(listed) = 'ARRAY', json_extract_string(listed, '$[*]'), NULL) AS other_names,
           last_known_institution AS institution_id, i.display_name AS institution_name, country_code
    FROM full_requests r
    LEFT JOIN (SELECT *, try_cast(display_name_alternatives AS JSON) AS listed FROM top_authors) a ON a.id = r.id
    LEFT JOIN catalog_names i ON entity = 'institutions' AND i.id = last_known_institution
    WHERE kind = 'author'""")

DOI_PMID_LOOKUP_SQL = statement(f"""
    WITH known AS (
        SELECT id, doc, 'doi' AS scheme, {string("doc.ids.doi")} AS stated FROM latest_works
        UNION ALL SELECT id, doc, 'pmid', {string("doc.ids.pmid")} FROM latest_works)
    SELECT request_id, kind, id AS work_id, {columns("doc", string, "title")},
           count(id) OVER (PARTITION BY request_id) AS matches
    FROM lookup_requests
    LEFT JOIN known ON scheme = kind
        AND {normalize_identifier_sql("wanted", "('https://' || kind || '.example/')")}
          = {normalize_identifier_sql("stated", "('https://' || scheme || '.example/')")}
    WHERE kind IN ('doi', 'pmid')""")

AUTHOR_WORKS_SQL = statement("""
    SELECT author_id, work_id, title, publication_year, cited_by_count,
           coalesce(bool_or(author_position = 'first'), false) AS is_first_author,
           list_sort(list_distinct(list(institution_id))) AS institution_ids, author_count
    FROM works_authorships
    JOIN (SELECT work_id, count(*) AS author_count FROM signatures GROUP BY ALL) USING (work_id)
    JOIN top_works ON id = work_id
    WHERE author_id IN (FROM requested_authors)
    GROUP BY ALL""")

ENTITY_YEAR_SERIES_SQL = statement(f"""
    WITH lists AS (
        SELECT entity, id, {items("doc.counts_by_year")} AS listed FROM all_records r
        WHERE entity NOT IN ('works', 'topics') AND version_no = if(entity = 'authors', versions, 1)
          AND EXISTS (FROM full_requests q WHERE q.id = r.id AND q.kind || 's' = r.entity)),
    years AS (
        SELECT entity, id AS entity_id, {columns("item", whole, "year works_count cited_by_count oa_works_count")}
        FROM (SELECT entity, id, unnest(listed) AS item, generate_subscripts(listed, 1) AS place FROM lists)
        QUALIFY row_number() OVER (PARTITION BY entity, id, year ORDER BY place DESC) = 1)
    SELECT *,
           sum(coalesce(works_count, 0)) OVER (PARTITION BY entity, entity_id ORDER BY year)::BIGINT AS cumulative_works
    FROM years WHERE year IS NOT NULL""")
