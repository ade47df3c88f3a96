"""DuckDB SQL reference implementations of the subject queries."""

from citeloom.sources.corpus_sql import columns, flag, items, statement, string, whole

_TOPIC_ANCESTORS = " UNION ALL ".join(
    f"""SELECT id AS topic_id, '{level}' AS level, {string(f"doc.{level}.id")} AS subject_id,
               {string(f"doc.{level}.display_name")} AS subject_name
        FROM kept_records WHERE entity = 'topics' AND subject_id <> ''"""
    for level in ("subfield", "field", "domain")
)

TOPIC_DISTRIBUTION_SQL = statement(f"""
    WITH above AS ({_TOPIC_ANCESTORS})
    SELECT level, subject_id, subject_name, count(DISTINCT work_id) AS work_count,
           count(DISTINCT work_id) / (SELECT count(DISTINCT work_id) FROM works_topics) AS share
    FROM (SELECT 'topic' AS level, topic_id AS subject_id, display_name AS subject_name, work_id
          FROM works_topics LEFT JOIN catalog_names ON entity = 'topics' AND id = topic_id
          UNION ALL
          SELECT level, subject_id, least_name, work_id FROM works_topics
          JOIN (SELECT *, min(subject_name) OVER (PARTITION BY level, subject_id) AS least_name FROM above)
          USING (topic_id))
    GROUP BY level, subject_id, subject_name""")

CONCEPT_DISTRIBUTION_SQL = statement(f"""
    WITH tags AS (
        SELECT id AS work_id, {string("item.id")} AS tag
        FROM (SELECT id, unnest({items("doc.concepts")}) AS item FROM latest_works) WHERE tag <> ''),
    known AS (
        SELECT id, doc, {columns("doc", string, "display_name")}, {columns("doc", whole, "level")}
        FROM kept_records WHERE entity = 'concepts'),
    above AS (
        SELECT id AS tag, {string("item.id")} AS ancestor
        FROM (SELECT id, unnest({items("doc.ancestors")}) AS item FROM known) WHERE ancestor <> '')
    SELECT concept_id, display_name, level, count(DISTINCT work_id) FILTER (tag = concept_id) AS direct_works,
           count(DISTINCT work_id) AS total_works
    FROM (SELECT work_id, tag, tag AS concept_id FROM tags
          UNION ALL SELECT work_id, tag, ancestor FROM tags JOIN above USING (tag))
    LEFT JOIN known ON id = concept_id
    GROUP BY ALL""")

MESH_MAJOR_TOPICS_SQL = statement(f"""
    SELECT {columns("item", string, "descriptor_ui")}, min({string("item.descriptor_name")}) AS descriptor_name,
           count(DISTINCT id) AS work_count,
           count(DISTINCT id) FILTER ({flag("item.is_major_topic")}) AS major_work_count,
           count(DISTINCT nullif({string("item.qualifier_ui")}, '')) AS qualifier_count
    FROM (SELECT id, unnest({items("doc.mesh")}) AS item FROM latest_works)
    WHERE descriptor_ui <> '' GROUP BY ALL""")

FIELD_CITATION_FLOWS_SQL = statement("""
    SELECT a.field_id AS citing_field, b.field_id AS cited_field, count(*) AS citations,
           count(*) / sum(count(*)) OVER (PARTITION BY a.field_id) AS share
    FROM citation_pairs LEFT JOIN main_fields a ON a.work_id = citing LEFT JOIN main_fields b ON b.work_id = cited
    GROUP BY a.field_id, b.field_id""")
