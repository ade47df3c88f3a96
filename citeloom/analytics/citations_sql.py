"""DuckDB SQL reference implementations of the citation graph queries."""

from citeloom.sources.corpus_sql import statement

_NEIGHBOURS = """
    SELECT citing AS id, 'citing' AS direction FROM citation_pairs WHERE cited IN (FROM requested_works)
    UNION SELECT cited, 'cited' FROM citation_pairs WHERE citing IN (FROM requested_works)"""


def _overlap_pairs_sql(work_col: str, join_key: str) -> str:
    return f"""(
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY {work_col}) AS n FROM proper_citations)
        SELECT a.{work_col} AS work_a, b.{work_col} AS work_b, a.n AS size_a, b.n AS size_b, count(*) AS common
        FROM sized a JOIN sized b ON a.{join_key} = b.{join_key} AND a.{work_col} < b.{work_col}
        GROUP BY ALL HAVING common >= 3)"""


def _pagerank_iteration_sql(iteration: int) -> str:
    return f"""
        scores_{iteration} AS MATERIALIZED (
            SELECT work_id, 0.15 / n + 0.85 * (stranded / n + coalesce(received, 0)) AS score
            FROM (SELECT *, (SELECT coalesce(sum(score), 0) FROM scores_{iteration - 1}
                             WHERE work_id NOT IN (SELECT citing FROM links)) AS stranded FROM nodes)
            LEFT JOIN (SELECT cited, sum(score / degree) AS received
                       FROM links JOIN scores_{iteration - 1} ON work_id = citing GROUP BY cited) ON cited = work_id)"""


CITATION_NEIGHBORHOOD_SQL = statement(_NEIGHBOURS)

CITATION_REPORT_SQL = statement(f"""
    WITH listed AS (
        SELECT id, bool_or(direction = 'citing') AS is_citing, bool_or(direction = 'cited') AS is_cited
        FROM ({_NEIGHBOURS}) GROUP BY id),
    teams AS (
        SELECT work_id AS id,
               list(struct_pack(author_id, institution_id, author_position, raw_affiliation_string)
                    ORDER BY author_id, institution_id NULLS FIRST, author_position NULLS FIRST,
                             raw_affiliation_string NULLS FIRST) AS team
        FROM (SELECT DISTINCT * FROM works_authorships) GROUP BY work_id)
    SELECT listed.id, is_citing, is_cited, title, w.display_name, coalesce(team, []) AS authorships, abstract, doi,
           publication_date, cited_by_count, type, pdf_url, NULL::VARCHAR[] AS funders, a.is_oa, language, oa_url,
           s.display_name AS source_display_name, source_id
    FROM listed
    LEFT JOIN top_works w USING (id)
    LEFT JOIN abstracts USING (id)
    LEFT JOIN teams USING (id)
    LEFT JOIN top_access a ON a.work_id = listed.id
    LEFT JOIN top_locations l ON l.work_id = listed.id
    LEFT JOIN catalog_names s ON s.entity = 'sources' AND s.id = source_id""")

CITATION_REPORT_WITH_FUNDERS_SQL = f"""
    SELECT report.* REPLACE (coalesce(names, []) AS funders)
    FROM ({CITATION_REPORT_SQL}) report
    LEFT JOIN (SELECT work_id, list(name ORDER BY name) AS names
               FROM (SELECT work_id, coalesce(min(funder_name) FILTER (funder_name <> ''), funder_id) AS name
                     FROM works_funders WHERE funder_id <> '' GROUP BY work_id, funder_id)
               GROUP BY work_id) ON work_id = id"""

CITATION_HOPS_SQL = statement("""
    WITH RECURSIVE moves AS (
        SELECT citing AS id, cited AS next_id, 'cited' AS direction FROM citation_pairs
        UNION ALL SELECT cited, citing, 'citing' FROM citation_pairs),
    walked AS (
        SELECT id, unnest(['cited', 'citing']) AS direction, 0 AS hops FROM requested_works
        UNION SELECT next_id, direction, hops + 1 FROM walked JOIN moves USING (id, direction) WHERE hops < 3)
    SELECT id, direction, min(hops) AS hops FROM walked GROUP BY ALL""")

CITATION_COUNTS_SQL = statement(
    """
    SELECT work_id, listed IS NOT NULL AS in_works, coalesce(incoming, 0) AS citing_works,
           coalesce(outgoing, 0) AS referenced_works, stated_citations
    FROM (SELECT id AS work_id, count(*) AS listed, max(cited_by_count) AS stated_citations FROM works GROUP BY ALL)
    FULL JOIN (SELECT cited AS work_id, count(*) AS incoming FROM citation_pairs GROUP BY ALL) USING (work_id)
    FULL JOIN (SELECT citing AS work_id, count(*) AS outgoing FROM citation_pairs GROUP BY ALL) USING (work_id)"""
)

RETRACTED_CITATIONS_SQL = statement("""
    SELECT citing AS work_id, count(*) FILTER (is_retracted) AS retracted_references, count(*) AS reference_count,
           retracted_references / reference_count AS retracted_share
    FROM proper_citations LEFT JOIN top_works ON id = cited
    GROUP BY citing HAVING retracted_references > 0""")

COCITATION_PAIRS_SQL = statement(f"""
    SELECT work_a, work_b, common AS cocitations, common / sqrt(size_a * size_b) AS similarity
    FROM {_overlap_pairs_sql("cited", "citing")}""")

BIBLIOGRAPHIC_COUPLING_SQL = statement(f"""
    SELECT work_a, work_b, common AS shared_references, common / (size_a + size_b - common) AS overlap
    FROM {_overlap_pairs_sql("citing", "cited")}""")

CITATION_PAGERANK_SQL = statement(f"""
    WITH nodes AS MATERIALIZED (
        SELECT *, count(*) OVER () AS n
        FROM (SELECT citing AS work_id FROM citation_pairs UNION SELECT cited FROM citation_pairs)),
    links AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY citing) AS degree FROM proper_citations),
    scores_0 AS MATERIALIZED (SELECT work_id, 1 / n AS score FROM nodes),
    {", ".join(_pagerank_iteration_sql(iteration) for iteration in range(1, 21))}
    FROM scores_20""")
