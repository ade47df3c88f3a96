"""DuckDB SQL reference implementations of the co-authorship network queries."""

from citeloom.sources.corpus_sql import statement

_COAUTHOR_EDGES = "SELECT DISTINCT x.author_id AS a, y.author_id AS b FROM signatures x JOIN signatures y USING (work_id)"

COAUTHOR_NETWORK_SQL = statement("""
    SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS shared_works, sum(1 / (n - 1)) AS strength
    FROM (SELECT *, count(*) OVER (PARTITION BY work_id) AS n FROM signatures) a
    JOIN signatures b ON a.work_id = b.work_id AND a.author_id < b.author_id
    GROUP BY ALL""")

COAUTHOR_COMPONENTS_SQL = statement(f"""
    WITH RECURSIVE links AS ({_COAUTHOR_EDGES}),
    reached AS (
        SELECT a AS author_id, a AS origin FROM links GROUP BY a HAVING a = min(b)
        UNION SELECT b, origin FROM reached JOIN links ON a = author_id WHERE origin < b)
    SELECT author_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reached GROUP BY author_id""")

COLLABORATION_DISTANCE_SQL = statement(f"""
    WITH RECURSIVE links AS ({_COAUTHOR_EDGES}),
    reached (author_id, distance) USING KEY (author_id) AS (
        SELECT 'https://scholar.example/A9000000001', 0
        UNION ALL
        SELECT DISTINCT b, distance + 1 FROM reached JOIN links ON a = author_id
        WHERE b NOT IN (SELECT author_id FROM recurring.reached))
    SELECT a AS author_id, own.distance, min(b) FILTER (other.distance = own.distance - 1) AS via_author_id
    FROM links LEFT JOIN reached own ON own.author_id = a LEFT JOIN reached other ON other.author_id = b
    GROUP BY ALL""")

# The exact counts that approx_author_reach estimates.
EXACT_AUTHOR_REACH_SQL = statement(f"""
    WITH links AS ({_COAUTHOR_EDGES})
    SELECT one.a AS author_id, count(DISTINCT two.b) AS reach
    FROM links one JOIN links two ON two.a = one.b GROUP BY ALL""")
