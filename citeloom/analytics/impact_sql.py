"""DuckDB reference SQL for the citation indicators."""

from citeloom.sources.corpus_sql import statement

AUTHOR_H_INDEX_SQL = statement("""
    SELECT author_id, count(*) AS work_count, sum(received)::BIGINT AS citations,
           count(*) FILTER (received >= place) AS h_index, sum(from_self)::BIGINT AS self_citations
    FROM (SELECT s.author_id, count(citing) AS received, count(own.work_id) AS from_self,
                 row_number() OVER (PARTITION BY s.author_id ORDER BY count(citing) DESC) AS place
          FROM signatures s
          LEFT JOIN proper_citations ON cited = s.work_id
          LEFT JOIN signatures own ON own.work_id = citing AND own.author_id = s.author_id
          GROUP BY s.author_id, s.work_id)
    GROUP BY author_id""")

SOURCE_TWO_YEAR_CITEDNESS_SQL = statement("""
    SELECT source_id, year, count(DISTINCT item) AS item_count, count(citer.id) AS citations,
           citations / item_count AS citedness
    FROM (SELECT id AS item, source_id, publication_year::BIGINT + unnest([1, 2]) AS year
          FROM top_works JOIN top_locations ON work_id = id WHERE publication_year IS NOT NULL)
    LEFT JOIN citation_pairs ON cited = item
    LEFT JOIN top_works citer ON citer.id = citing AND citer.publication_year = year
    GROUP BY source_id, year""")

FIELD_NORMALIZED_CITATIONS_SQL = statement("""
    SELECT work_id, field_id, publication_year, cited_by_count, count(*) OVER peers AS peer_count,
           cited_by_count / nullif(avg(cited_by_count) OVER peers, 0) AS normalized_citations,
           (rank() OVER (peers ORDER BY cited_by_count) - 1) / count(*) OVER peers AS percentile
    FROM main_fields JOIN top_works ON id = work_id
    WHERE publication_year IS NOT NULL AND cited_by_count IS NOT NULL
    WINDOW peers AS (PARTITION BY field_id, publication_year)""")

# The sorted citation counts per year from which approx_citation_percentiles selects its estimates.
CITATIONS_BY_YEAR_SQL = statement("""
    SELECT publication_year, list(cited_by_count ORDER BY cited_by_count) AS ascending
    FROM top_works WHERE cited_by_count IS NOT NULL GROUP BY ALL""")
