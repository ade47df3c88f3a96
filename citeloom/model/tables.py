"""Table definitions for the seven entities. Parsing, schemas and sort order all derive from these declarations."""

from __future__ import annotations

from citeloom.model.declare import (
    Field,
    Table,
    bigint,
    boolean,
    exploded_id,
    integer,
    joined_text,
    json_text,
    link,
    optional_json_text,
    ordered_json_text,
    real,
    text,
)

# Listed in the order a conversion starts processing them.
ENTITIES = (
    "topics",
    "authors",
    "concepts",
    "institutions",
    "publishers",
    "sources",
    "works",
)

# Dimension entities, which describe the other entities and are always deduplicated by id.
CATALOG_ENTITIES = ("topics", "concepts", "institutions", "publishers", "sources")

CANONICAL_ID = "canonical"

_COUNT_FIELDS = integer("works_count", "cited_by_count")
_LOCATION_FIELDS = (
    text(source_id="source.id")
    | text("landing_page_url", "pdf_url")
    | boolean("is_oa")
    | text("version", "license")
)


def _object_table(
    entity: str, source: str, fields: dict[str, Field], **options
) -> Table:
    return Table(f"{entity}_{source}", fields, source, **options)


def _list_table(entity: str, source: str, fields: dict[str, Field], **options) -> Table:
    return Table(f"{entity}_{source}", fields, source, is_list=True, **options)


def _link_table(entity: str, source: str, fields: dict[str, Field], **options) -> Table:
    """Define a link table whose first column is the target id. List elements without one are dropped."""
    return _list_table(entity, source, fields, required=next(iter(fields)), **options)


def _external_ids_table(entity: str, fields: dict[str, Field], **options) -> Table:
    return _object_table(entity, "ids", text(CANONICAL_ID) | fields, **options)


def _yearly_counts_table(entity: str) -> Table:
    fields = integer("year") | _COUNT_FIELDS | integer("oa_works_count")
    return _list_table(entity, "counts_by_year", fields, then_sorted_by=("year",))


# Table names, column names and column order follow the snapshot's conventional relational schema.
CORE_TABLES = (
    Table(
        "topics",
        text("display_name")
        | text(subfield_id="subfield.id", subfield_display_name="subfield.display_name")
        | text(field_id="field.id", field_display_name="field.display_name")
        | text(domain_id="domain.id", domain_display_name="domain.display_name")
        | text("description")
        | joined_text("keywords")
        | text("works_api_url", wikipedia_id="ids.wikipedia")
        | _COUNT_FIELDS
        | {"updated_date": Field(text, "updated", fallback="updated_date")}
        | ordered_json_text("siblings"),
    ),
    Table(
        "authors",
        text("orcid", "display_name")
        | json_text("display_name_alternatives")
        | _COUNT_FIELDS
        | text(last_known_institution="last_known_institution.id")
        | text("works_api_url", "updated_date"),
        newer_by="updated_date",
    ),
    _external_ids_table(
        "authors", text("orcid", "scopus", "twitter", "wikipedia") | bigint("mag")
    ),
    _yearly_counts_table("authors"),
    Table(
        "concepts",
        text("wikidata", "display_name")
        | integer("level")
        | text("description")
        | _COUNT_FIELDS
        | text("image_url", "image_thumbnail_url", "works_api_url", "updated_date"),
    ),
    _external_ids_table(
        "concepts",
        text("wikidata", "wikipedia")
        | json_text("umls_aui", "umls_cui")
        | bigint("mag"),
    ),
    _yearly_counts_table("concepts"),
    _link_table("concepts", "ancestors", text(ancestor_id="id")),
    _link_table(
        "concepts", "related_concepts", text(related_concept_id="id") | real("score")
    ),
    Table(
        "institutions",
        text(
            "ror",
            "display_name",
            "country_code",
            "type",
            "homepage_url",
            "image_url",
            "image_thumbnail_url",
        )
        | json_text("display_name_acronyms", "display_name_alternatives")
        | _COUNT_FIELDS
        | text("works_api_url", "updated_date"),
    ),
    _external_ids_table(
        "institutions", text("ror", "grid", "wikipedia", "wikidata") | bigint("mag")
    ),
    _yearly_counts_table("institutions"),
    _object_table(
        "institutions",
        "geo",
        text("city", "geonames_city_id", "region", "country_code", "country")
        | real("latitude", "longitude"),
    ),
    _link_table(
        "institutions",
        "associated_institutions",
        text(associated_institution_id="id") | text("relationship"),
        # Some snapshots use this misspelled key.
        fallback="associated_insitutions",
    ),
    Table(
        "publishers",
        text("display_name")
        | json_text("alternate_titles", "country_codes")
        | integer("hierarchy_level")
        | link("parent_publisher")
        | _COUNT_FIELDS
        | text("sources_api_url", "updated_date"),
    ),
    _external_ids_table("publishers", text("ror", "wikidata")),
    _yearly_counts_table("publishers"),
    Table(
        "sources",
        text("issn_l")
        | json_text("issn")
        | text("display_name", "publisher")
        | _COUNT_FIELDS
        | boolean("is_oa", "is_in_doaj")
        | text("homepage_url", "works_api_url", "updated_date"),
    ),
    _external_ids_table(
        "sources",
        text("issn_l") | json_text("issn") | bigint("mag") | text("wikidata", "fatcat"),
    ),
    _yearly_counts_table("sources"),
    Table(
        "works",
        text("doi", "title", "display_name")
        | integer("publication_year")
        | text("publication_date", "type")
        | integer("cited_by_count")
        | boolean("is_retracted", "is_paratext")
        | text("cited_by_api_url")
        | optional_json_text("abstract_inverted_index")
        | text("language"),
        newer_by="cited_by_count",
    ),
    _external_ids_table(
        "works",
        text("doi") | bigint("mag") | text("pmid", "pmcid"),
        searched_by=("doi", "pmid"),
    ),
    Table(
        "works_primary_locations",
        _LOCATION_FIELDS,
        "primary_location",
        required="source_id",
    ),
    Table(
        "works_best_oa_locations",
        _LOCATION_FIELDS,
        "best_oa_location",
        required="source_id",
    ),
    _link_table("works", "locations", _LOCATION_FIELDS),
    _list_table(
        "works",
        "authorships",
        text("author_position", author_id="author.id")
        | exploded_id(institution_id="institutions")
        | text("raw_affiliation_string"),
        required="author_id",
        then_sorted_by=("author_id",),
    ),
    _object_table(
        "works", "biblio", text("volume", "issue", "first_page", "last_page")
    ),
    _object_table(
        "works",
        "open_access",
        boolean("is_oa")
        | text("oa_status", "oa_url")
        | boolean("any_repository_has_fulltext"),
    ),
    _link_table("works", "topics", text(topic_id="id") | real("score")),
    _link_table("works", "concepts", text(concept_id="id") | real("score")),
    _list_table(
        "works",
        "mesh",
        text("descriptor_ui", "descriptor_name", "qualifier_ui", "qualifier_name")
        | boolean("is_major_topic"),
    ),
    _link_table("works", "referenced_works", text(referenced_work_id="")),
    _link_table("works", "related_works", text(related_work_id="")),
)

# Written only on request. The citation report lists funders if this table exists.
OPTIONAL_TABLES = (
    _link_table("works", "funders", text(funder_id="id", funder_name="display_name")),
)

TABLES = {table.name: table for table in CORE_TABLES + OPTIONAL_TABLES}

# Re-sorted copies for the two lookups that cannot use a table's primary sort order: name -> (source table, sort keys).
SECONDARY_COPIES = {
    "works_authorships_by_author": ("works_authorships", ("author_id", "work_id")),
    "works_referenced_works_by_cited": (
        "works_referenced_works",
        ("referenced_work_id", "work_id"),
    ),
}


def table_named(name: str) -> Table:
    if name not in TABLES:
        raise ValueError(
            f"unknown table {name!r}; the tables are {', '.join(sorted(TABLES))}"
        )
    return TABLES[name]


def tables_of(*entities: str) -> list[str]:
    """Return the core table names for the given entities."""
    return [table.name for table in CORE_TABLES if table.entity in entities]
