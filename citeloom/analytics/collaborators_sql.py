"""DuckDB SQL reference implementations of the collaborator queries."""

from citeloom.sources.corpus_sql import statement

COAUTHOR_COUNTS_SQL = statement("""
    SELECT row_number() OVER (ORDER BY count(DISTINCT title) DESC, authors.display_name NULLS LAST) AS position,
           authors.display_name AS collaborator, count(DISTINCT title) AS paper_count
    FROM signatures own
    JOIN signatures other ON other.work_id = own.work_id AND other.author_id <> own.author_id
    JOIN authors ON authors.id = other.author_id
    JOIN works ON works.id = own.work_id
    WHERE own.author_id = 'https://scholar.example/A9000000001'
    GROUP BY authors.display_name""")

COAUTHOR_TOP200_SQL = statement("""
    SELECT own.author_id,
           row_number() OVER (PARTITION BY own.author_id ORDER BY count(*) DESC, display_name NULLS LAST)::INT
               AS position,
           display_name AS collaborator, count(*) AS paper_count
    FROM signatures own
    JOIN signatures other ON other.work_id = own.work_id AND other.author_id <> own.author_id
    LEFT JOIN top_authors ON top_authors.id = other.author_id
    WHERE own.author_id IN (FROM requested_authors)
    GROUP BY own.author_id, display_name
    QUALIFY position <= 200""")
