"""DuckDB reference SQL for the contents of the derived databases."""

from citeloom.sources.corpus_sql import normalize_identifier_sql, statement

_CHILD_ROWS = " UNION ALL ".join(
    f"SELECT 'works_{name}' AS table_name, work_id AS entity_id FROM works_{name} WHERE work_id IN (FROM core)"
    for name in (
        "authorships",
        "referenced_works",
        "topics",
        "primary_locations",
        "open_access",
    )
)

EXTRACT_SUBCORPUS_SQL = statement(f"""
    WITH core AS (
        SELECT work_id FROM works_authorships
        WHERE author_id IN (FROM requested_authors)
           OR institution_id IN (SELECT id FROM full_requests WHERE kind = 'institution'))
    SELECT *, count(*) AS row_count
    FROM ({_CHILD_ROWS}
          UNION ALL SELECT 'works', id FROM works
          WHERE id IN (FROM core)
             OR id IN (SELECT referenced_work_id FROM works_referenced_works WHERE work_id IN (FROM core))
          UNION ALL SELECT 'authors', id FROM authors
          WHERE id IN (SELECT author_id FROM works_authorships WHERE work_id IN (FROM core)))
    GROUP BY ALL""")

MERGE_DUPLICATE_WORKS_SQL = statement(
    f"""
    WITH RECURSIVE described AS (
        SELECT id, {normalize_identifier_sql("doi", "'https://doi.example/'")} AS doi_key,
               nullif(trim(lower(replace(title, 'İ', 'i' || chr(775))), ' '), '') AS title_key,
               (SELECT list(author_id ORDER BY author_id) FROM signatures WHERE work_id = id) AS team
        FROM top_works),
    links AS (
        SELECT a.id, b.id AS other FROM described a JOIN described b USING (doi_key)
        UNION SELECT a.id, b.id FROM described a JOIN described b USING (title_key, team)),
    reach AS (
        SELECT id AS work_id, id AS reached FROM described
        UNION SELECT work_id, other FROM reach JOIN links ON id = reached),
    merged AS (SELECT work_id, min(reached) AS merged_id, count(*) AS group_size FROM reach GROUP BY work_id),
    edges AS (
        SELECT DISTINCT coalesce(a.merged_id, citing) AS source, coalesce(b.merged_id, cited) AS target
        FROM citation_pairs LEFT JOIN merged a ON a.work_id = citing LEFT JOIN merged b ON b.work_id = cited)
    SELECT *, (SELECT count(*) FROM edges WHERE target = merged_id AND source <> target) AS citing_works FROM merged"""
)
