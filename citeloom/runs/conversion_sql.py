"""DuckDB reference queries for the expected results of the conversion jobs."""

from citeloom.sources.corpus_sql import (
    at,
    columns,
    escaped_json_text,
    flag,
    has_keys,
    items,
    json_text,
    long,
    real,
    statement,
    string,
    whole,
)

_COUNT_COLUMNS_SQL = columns("doc", whole, "works_count cited_by_count")


def _records_sql(entity: str) -> str:
    return f"(SELECT id, doc FROM kept_records WHERE entity = '{entity}')"


def _array_elements_sql(entity: str, key: str) -> str:
    return f"(SELECT id, unnest({items(f'doc.{key}')}) AS item FROM {_records_sql(entity)})"


def _nested_objects_sql(entity: str, key: str) -> str:
    return f"(SELECT id, {at(f'doc.{key}')} AS item FROM {_records_sql(entity)} WHERE {has_keys('item')})"


def _locations_sql(source_sql: str) -> str:
    return f"""
        SELECT id AS work_id, {string("item.source.id")} AS source_id,
               {columns("item", string, "landing_page_url pdf_url")}, {columns("item", flag, "is_oa")},
               {columns("item", string, "version license")}
        FROM {source_sql} WHERE source_id <> ''"""


def _subjects_sql(key: str) -> str:
    return f"""SELECT id AS work_id, {string("item.id")} AS subject_id, {columns("item", real, "score")}
               FROM {_array_elements_sql("works", key)} WHERE subject_id <> ''"""


def _work_links_sql(key: str) -> str:
    return f"SELECT id AS work_id, {string('item')} AS target_id FROM {_array_elements_sql('works', key)} WHERE target_id <> ''"


def _catalog_links_sql(source_sql: str, *extra_columns: str) -> str:
    select_list = ", ".join([f"{string('item.id')} AS to_id", *extra_columns])
    return f"SELECT id AS from_id, {select_list} FROM {source_sql} WHERE to_id <> ''"


def _ids(entity: str, string_columns: str, *extra_columns: str) -> str:
    select_list = ", ".join(
        [columns("item", string, f"canonical {string_columns}"), *extra_columns]
    )
    return f"SELECT '{entity}' AS entity, id AS entity_id, {select_list} FROM {_nested_objects_sql(entity, 'ids')}"


_MAG_COLUMN_SQL = columns("item", long, "mag")
_ASSOCIATED_INSTITUTIONS_SQL = f"""(
    SELECT id, unnest(if(json_array_length({at("doc.associated_institutions")}) > 0,
                         {items("doc.associated_institutions")}, {items("doc.associated_insitutions")})) AS item
    FROM {_records_sql("institutions")})"""
_ENTITIES_WITH_YEARLY_COUNTS = (
    "authors",
    "concepts",
    "institutions",
    "publishers",
    "sources",
)

# The query for each of the 33 tables.
_TABLE_QUERIES = (
    {
        "works": f"""
        SELECT id, {columns("doc", string, "doi title display_name")}, {columns("doc", whole, "publication_year")},
               {columns("doc", string, "publication_date type")}, {columns("doc", whole, "cited_by_count")},
               {columns("doc", flag, "is_retracted is_paratext")}, {columns("doc", string, "cited_by_api_url")},
               nullif({escaped_json_text("doc.abstract_inverted_index")}, 'null') AS abstract_inverted_index,
               {columns("doc", string, "language")}
        FROM {_records_sql("works")}""",
        "authors": f"""
        SELECT id, {columns("doc", string, "orcid display_name")},
               {columns("doc", json_text, "display_name_alternatives")}, {_COUNT_COLUMNS_SQL},
               {string("doc.last_known_institution.id")} AS last_known_institution,
               {columns("doc", string, "works_api_url updated_date")}
        FROM {_records_sql("authors")}""",
        "topics": f"""
        SELECT id, {columns("doc", string, "display_name")},
               {string("doc.subfield.id")} AS subfield_id,
               {string("doc.subfield.display_name")} AS subfield_display_name,
               {string("doc.field.id")} AS field_id, {string("doc.field.display_name")} AS field_display_name,
               {string("doc.domain.id")} AS domain_id, {string("doc.domain.display_name")} AS domain_display_name,
               {columns("doc", string, "description")},
               coalesce(array_to_string([{string("k")} FOR k IN {items("doc.keywords")}], '; '), '') AS keywords,
               {columns("doc", string, "works_api_url")}, {string("doc.ids.wikipedia")} AS wikipedia_id, {_COUNT_COLUMNS_SQL},
               coalesce(nullif({string("doc.updated")}, ''), {string("doc.updated_date")}) AS updated_date,
               {columns("doc", escaped_json_text, "siblings")}
        FROM {_records_sql("topics")}""",
        "concepts": f"""
        SELECT id, {columns("doc", string, "wikidata display_name")}, {columns("doc", whole, "level")},
               {columns("doc", string, "description")}, {_COUNT_COLUMNS_SQL},
               {columns("doc", string, "image_url image_thumbnail_url works_api_url updated_date")}
        FROM {_records_sql("concepts")}""",
        "institutions": f"""
        SELECT id, {columns("doc", string, "ror display_name country_code type homepage_url")},
               {columns("doc", string, "image_url image_thumbnail_url")},
               {columns("doc", json_text, "display_name_acronyms display_name_alternatives")}, {_COUNT_COLUMNS_SQL},
               {columns("doc", string, "works_api_url updated_date")}
        FROM {_records_sql("institutions")}""",
        "publishers": f"""
        SELECT id, {columns("doc", string, "display_name")},
               {columns("doc", json_text, "alternate_titles country_codes")},
               {columns("doc", whole, "hierarchy_level")},
               if(json_type({at("doc.parent_publisher")}) = 'OBJECT', {string("doc.parent_publisher.id")},
                  {string("doc.parent_publisher")}) AS parent_publisher,
               {_COUNT_COLUMNS_SQL}, {columns("doc", string, "sources_api_url updated_date")}
        FROM {_records_sql("publishers")}""",
        "sources": f"""
        SELECT id, {columns("doc", string, "issn_l")}, {columns("doc", json_text, "issn")},
               {columns("doc", string, "display_name publisher")}, {_COUNT_COLUMNS_SQL},
               {columns("doc", flag, "is_oa is_in_doaj")},
               {columns("doc", string, "homepage_url works_api_url updated_date")}
        FROM {_records_sql("sources")}""",
        "works_authorships": f"""
        SELECT id AS work_id, {columns("item", string, "author_position")}, {string("item.author.id")} AS author_id,
               unnest(if(len(signed_for) > 0, signed_for, [NULL])) AS institution_id,
               {columns("item", string, "raw_affiliation_string")}
        FROM (SELECT *, [{string("i.id")} FOR i IN {items("item.institutions")} IF {string("i.id")} <> ''] AS signed_for
              FROM {_array_elements_sql("works", "authorships")})
        WHERE author_id <> ''""",
        "works_primary_locations": _locations_sql(
            _nested_objects_sql("works", "primary_location")
        ),
        "works_best_oa_locations": _locations_sql(
            _nested_objects_sql("works", "best_oa_location")
        ),
        "works_locations": _locations_sql(_array_elements_sql("works", "locations")),
        "works_topics": _subjects_sql("topics"),
        "works_concepts": _subjects_sql("concepts"),
        "works_referenced_works": _work_links_sql("referenced_works"),
        "works_related_works": _work_links_sql("related_works"),
        "works_mesh": f"""
        SELECT id AS work_id, {columns("item", string, "descriptor_ui descriptor_name qualifier_ui qualifier_name")},
               {columns("item", flag, "is_major_topic")}
        FROM {_array_elements_sql("works", "mesh")}""",
        "works_biblio": f"""
        SELECT id AS work_id, {columns("item", string, "volume issue first_page last_page")}
        FROM {_nested_objects_sql("works", "biblio")}""",
        "works_open_access": f"""
        SELECT id AS work_id, {columns("item", flag, "is_oa")}, {columns("item", string, "oa_status oa_url")},
               {columns("item", flag, "any_repository_has_fulltext")}
        FROM {_nested_objects_sql("works", "open_access")}""",
        "institutions_geo": f"""
        SELECT id AS institution_id, {columns("item", string, "city geonames_city_id region country_code country")},
               {columns("item", real, "latitude longitude")}
        FROM {_nested_objects_sql("institutions", "geo")}""",
        "concepts_ancestors": _catalog_links_sql(
            _array_elements_sql("concepts", "ancestors")
        ),
        "concepts_related_concepts": _catalog_links_sql(
            _array_elements_sql("concepts", "related_concepts"),
            columns("item", real, "score"),
        ),
        "institutions_associated_institutions": _catalog_links_sql(
            _ASSOCIATED_INSTITUTIONS_SQL, columns("item", string, "relationship")
        ),
        "works_ids": _ids("works", "doi pmid pmcid", _MAG_COLUMN_SQL),
        "authors_ids": _ids(
            "authors", "orcid scopus twitter wikipedia", _MAG_COLUMN_SQL
        ),
        "concepts_ids": _ids(
            "concepts",
            "wikidata wikipedia",
            columns("item", json_text, "umls_aui umls_cui"),
            _MAG_COLUMN_SQL,
        ),
        "institutions_ids": _ids(
            "institutions", "ror grid wikipedia wikidata", _MAG_COLUMN_SQL
        ),
        "publishers_ids": _ids("publishers", "ror wikidata"),
        "sources_ids": _ids(
            "sources",
            "issn_l wikidata fatcat",
            columns("item", json_text, "issn"),
            _MAG_COLUMN_SQL,
        ),
    }
    | {
        f"{entity}_counts_by_year": f"""
        SELECT '{entity}' AS entity, id AS entity_id,
               {columns("item", whole, "year works_count cited_by_count oa_works_count")}
        FROM {_array_elements_sql(entity, "counts_by_year")}"""
        for entity in _ENTITIES_WITH_YEARLY_COUNTS
    }
)


def _union_by_table_sql(*table_names: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS table_name, * FROM ({_TABLE_QUERIES[name]})"
        for name in table_names
    )


def _union_by_suffix_sql(suffix: str) -> str:
    return " UNION ALL BY NAME ".join(
        query for name, query in _TABLE_QUERIES.items() if name.endswith(suffix)
    )


FLATTEN_SNAPSHOT_SQL = statement(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({_TABLE_QUERIES[name]})"
        for name in _TABLE_QUERIES
    )
)
FLATTEN_WORKS_SQL = statement(_TABLE_QUERIES["works"])
FLATTEN_AUTHORS_SQL = statement(_TABLE_QUERIES["authors"])
FLATTEN_TOPICS_SQL = statement(_TABLE_QUERIES["topics"])
FLATTEN_CONCEPTS_SQL = statement(_TABLE_QUERIES["concepts"])
FLATTEN_INSTITUTIONS_SQL = statement(_TABLE_QUERIES["institutions"])
FLATTEN_PUBLISHERS_SQL = statement(_TABLE_QUERIES["publishers"])
FLATTEN_SOURCES_SQL = statement(_TABLE_QUERIES["sources"])
FLATTEN_WORK_AUTHORSHIPS_SQL = statement(_TABLE_QUERIES["works_authorships"])
FLATTEN_WORK_MESH_SQL = statement(_TABLE_QUERIES["works_mesh"])
FLATTEN_INSTITUTION_GEO_SQL = statement(_TABLE_QUERIES["institutions_geo"])
FLATTEN_WORK_LOCATIONS_SQL = statement(
    _union_by_table_sql(
        "works_primary_locations", "works_best_oa_locations", "works_locations"
    )
)
FLATTEN_WORK_SUBJECTS_SQL = statement(
    _union_by_table_sql("works_topics", "works_concepts")
)
FLATTEN_WORK_LINKS_SQL = statement(
    _union_by_table_sql("works_referenced_works", "works_related_works")
)
FLATTEN_WORK_BIBLIO_ACCESS_SQL = statement(
    _union_by_table_sql("works_biblio", "works_open_access")
)
FLATTEN_CATALOG_LINKS_SQL = statement(
    _union_by_table_sql(
        "concepts_ancestors",
        "concepts_related_concepts",
        "institutions_associated_institutions",
    )
)
FLATTEN_COUNTS_BY_YEAR_SQL = statement(_union_by_suffix_sql("_counts_by_year"))

FLATTEN_EXTERNAL_IDS_SQL = statement(f"""
    SELECT entity, entity_id, canonical, doi, mag, pmid, pmcid, orcid, scopus, twitter, wikipedia, wikidata,
           umls_aui, umls_cui, ror, grid, issn_l, issn, fatcat
    FROM ({_union_by_suffix_sql("_ids")})""")

FLATTEN_WORK_FUNDERS_SQL = statement(f"""
    SELECT id AS work_id, {string("item.id")} AS funder_id, {string("item.display_name")} AS funder_name
    FROM {_array_elements_sql("works", "funders")} WHERE funder_id <> ''""")

FLATTEN_FIRST_FILES_SQL = statement("""
    SELECT entity, path, (SELECT count(*) FROM all_records r WHERE r.path = f.path) AS records,
           (SELECT count(*) FROM kept_records r WHERE r.path = f.path) AS main_rows
    FROM (SELECT DISTINCT entity, path FROM all_lines) f
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY path) <= 2""")

REBUILD_LATEST_SQL = statement(f"""
    SELECT entity, id, path, {columns("doc", string, "display_name")}, {columns("doc", whole, "cited_by_count")},
           versions, min(path) OVER (PARTITION BY entity, id) AS first_path
    FROM all_records QUALIFY version_no = versions""")

FLATTEN_RECENT_ONLY_SQL = statement(f"""
    SELECT entity, id, path, {columns("doc", string, "display_name")}, {columns("doc", whole, "cited_by_count")},
           count(*) OVER (PARTITION BY entity, id) AS versions
    FROM all_records
    JOIN (SELECT path, size_bytes, modified_at FROM snapshot_files WHERE listing = 'current'
          EXCEPT SELECT path, size_bytes, modified_at FROM snapshot_files WHERE listing = 'previous') USING (path)
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY version_no DESC) = 1""")

QUARANTINE_BAD_LINES_SQL = statement(
    """
    SELECT entity, path, line_no, status AS reason, line FROM all_lines WHERE status IN ('bad_json', 'no_id')"""
)

SNAPSHOT_TO_COAUTHORS_SQL = statement(f"""
    WITH signed AS ({_TABLE_QUERIES["works_authorships"]})
    SELECT row_number() OVER (ORDER BY count(DISTINCT title) DESC, a.display_name NULLS LAST) AS position,
           a.display_name AS collaborator, count(DISTINCT title) AS paper_count
    FROM signed own
    JOIN signed other ON other.work_id = own.work_id AND other.author_id <> own.author_id
    JOIN ({_TABLE_QUERIES["authors"]}) a ON a.id = other.author_id
    JOIN ({_TABLE_QUERIES["works"]}) w ON w.id = own.work_id
    WHERE own.author_id = 'https://scholar.example/A9000000001'
    GROUP BY a.display_name""")


def _keyed_rows_sql(table_name: str, query: str) -> str:
    key_expr = "entity_id" if table_name.endswith(("_ids", "_counts_by_year")) else "#1"
    date_expr = "NULL" if "_" in table_name or table_name == "works" else "updated_date"
    return f"SELECT '{table_name}' AS table_name, {key_expr} AS entity_id, {date_expr} AS updated_date FROM ({query})"


# The table name, entity id and updated date of every row in the 33 tables.
KEYED_ROWS_SQL = statement(
    " UNION ALL ".join(
        _keyed_rows_sql(name, query) for name, query in _TABLE_QUERIES.items()
    )
)
