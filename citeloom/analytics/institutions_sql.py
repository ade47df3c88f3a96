"""DuckDB reference SQL for the institution and country queries."""

from citeloom.sources.corpus_sql import statement

INSTITUTION_COLLABORATION_SQL = statement("""
    SELECT x.institution_id AS institution_a, y.institution_id AS institution_b, count(*) AS shared_works,
           a.display_name AS name_a, b.display_name AS name_b, a.country_code AS country_a,
           b.country_code AS country_b, a.country_code <> b.country_code AS is_international
    FROM affiliations x
    JOIN affiliations y ON x.work_id = y.work_id AND x.institution_id < y.institution_id
    LEFT JOIN catalog_names a ON a.entity = 'institutions' AND a.id = x.institution_id
    LEFT JOIN catalog_names b ON b.entity = 'institutions' AND b.id = y.institution_id
    GROUP BY ALL""")

COUNTRY_COLLABORATION_SQL = statement("""
    SELECT country_code, publication_year, count(*) AS work_count, count(*) FILTER (n > 1) AS international_count,
           international_count / work_count AS international_share
    FROM (SELECT work_id, country_code, count(*) OVER (PARTITION BY work_id) AS n
          FROM affiliations JOIN catalog_names ON entity = 'institutions' AND id = institution_id
          WHERE country_code <> '' GROUP BY work_id, country_code)
    JOIN top_works ON id = work_id
    GROUP BY country_code, publication_year""")

INSTITUTION_YEAR_OUTPUT_SQL = statement("""
    SELECT institution_id, publication_year, count(*) AS work_count, sum(1 / n) AS fractional_works,
           sum(coalesce(cited_by_count, 0))::BIGINT AS citations, count(*) FILTER (is_oa) AS oa_count
    FROM (SELECT *, count(*) OVER (PARTITION BY work_id) AS n FROM affiliations)
    JOIN top_works ON id = work_id
    LEFT JOIN top_access USING (work_id)
    GROUP BY ALL""")

# The exact counts that approx_institution_authors estimates.
EXACT_INSTITUTION_AUTHORS_SQL = """
    SELECT institution_id, count(DISTINCT author_id) AS authors, count(DISTINCT work_id) AS works
    FROM works_authorships GROUP BY ROLLUP (institution_id)
    HAVING institution_id IS NOT NULL OR grouping(institution_id) = 1"""

AUTHOR_MOBILITY_FLOWS_SQL = statement("""
    WITH held AS (
        SELECT author_id, publication_year AS year, list(DISTINCT institution_id) AS later
        FROM works_authorships JOIN top_works ON id = work_id
        WHERE institution_id <> '' AND publication_year IS NOT NULL GROUP BY ALL),
    changes AS (
        SELECT year, [x FOR x IN earlier IF x NOT IN later] AS dropped, [x FOR x IN later IF x NOT IN earlier] AS added
        FROM (SELECT *, lag(later) OVER (PARTITION BY author_id ORDER BY year) AS earlier FROM held)),
    flows AS (
        SELECT from_institution, to_institution, year, count(*) AS author_count,
               sum(1 / (len(dropped) * len(added))) AS fractional_authors
        FROM changes, unnest(dropped) AS d(from_institution), unnest(added) AS a(to_institution) GROUP BY ALL)
    SELECT flows.*, f.country_code AS from_country, t.country_code AS to_country
    FROM flows
    LEFT JOIN catalog_names f ON f.entity = 'institutions' AND f.id = from_institution
    LEFT JOIN catalog_names t ON t.entity = 'institutions' AND t.id = to_institution""")
