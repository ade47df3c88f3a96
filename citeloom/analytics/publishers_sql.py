"""DuckDB SQL reference implementation of the publisher query."""

from citeloom.sources.corpus_sql import at, columns, statement, string, whole

PUBLISHER_FAMILIES_SQL = statement(f"""
    WITH RECURSIVE listed AS (
        SELECT id, {columns("doc", whole, "works_count")},
               if(json_type({at("doc.parent_publisher")}) = 'OBJECT', {string("doc.parent_publisher.id")},
                  {string("doc.parent_publisher")}) AS parent
        FROM kept_records WHERE entity = 'publishers'),
    owned AS (
        SELECT id, id AS root_id, 0 AS depth FROM listed WHERE parent IS NULL OR parent NOT IN (SELECT id FROM listed)
        UNION ALL SELECT listed.id, root_id, depth + 1 FROM owned JOIN listed ON parent = owned.id)
    SELECT id AS publisher_id, root_id, depth, nullif(count(root_id) OVER kin, 0) AS family_size,
           sum(coalesce(works_count, 0)) FILTER (root_id IS NOT NULL) OVER kin::BIGINT AS family_works
    FROM listed LEFT JOIN owned USING (id)
    WINDOW kin AS (PARTITION BY root_id)""")
