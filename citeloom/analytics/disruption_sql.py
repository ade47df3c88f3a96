"""DuckDB reference SQL for the disruption index."""

from citeloom.sources.corpus_sql import statement

DISRUPTION_INDEX_SQL = statement("""
    SELECT w.id AS work_id, w.publication_year, coalesce(any_value(listed), 0) AS reference_count,
           count(*) FILTER (cites AND NOT shares) AS citing_work_only,
           count(*) FILTER (cites AND shares) AS citing_both,
           count(*) FILTER (shares AND NOT cites) AS citing_references_only,
           CASE WHEN reference_count > 0
                THEN (citing_work_only - citing_both) / nullif(count(follower), 0) END AS disruption
    FROM top_works w
    LEFT JOIN (SELECT citing, count(*) AS listed FROM proper_citations GROUP BY ALL) ON citing = w.id
    LEFT JOIN (SELECT focal, follower, f.publication_year::BIGINT AS their_year,
                      bool_or(direct) AS cites, bool_or(NOT direct) AS shares
               FROM (SELECT cited AS focal, citing AS follower, true AS direct FROM proper_citations
                     UNION ALL
                     SELECT own.citing, other.citing, false
                     FROM proper_citations own JOIN proper_citations other USING (cited))
               JOIN top_works f ON f.id = follower
               GROUP BY ALL)
           ON focal = w.id AND their_year - w.publication_year BETWEEN 1 AND 5
    WHERE w.publication_year IS NOT NULL
    GROUP BY w.id, w.publication_year""")
