"""Convert a data folder's line archive, either in full or for selected tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from citeloom.analytics.collaborators import DEFAULT_AUTHOR
from citeloom.model import CATALOG_ENTITIES, CORE_TABLES, ENTITIES, TABLES, tables_of
from citeloom.operators.sizing import repartition_small_input
from citeloom.operators.versions import LATEST
from citeloom.plans.convert import convert, convert_recent, extract_tables
from citeloom.plans.deploy import collaborators_from_snapshot
from citeloom.plans.ledger import FILES, ORIGINS, QUARANTINE, read_ledger
from citeloom.sources.corpus import Corpus
from citeloom.sources.literals import create_local_df
from citeloom.sources.mirror import Mirror, write_mirror
from citeloom.sources.records import (
    SOURCE_POSITION_COLUMNS,
    filter_snapshot_files,
    parse_lines,
    raise_on_bad_json,
    get_rejected_lines,
)
from citeloom.sources.scratch import scratch_folder, scratch_path
from citeloom.sources.versions import entity_metadata_key
from citeloom.sources.warehouse import Warehouse

YEAR_TABLES = [table.name for table in CORE_TABLES if table.source == "counts_by_year"]
ID_TABLES = [table.name for table in CORE_TABLES if table.source == "ids"]

# Identifier schemes across all entities, in output column order.
ID_SCHEMES = "canonical doi mag pmid pmcid orcid scopus twitter wikipedia wikidata umls_aui umls_cui ror grid".split()
ID_SCHEMES += ["issn_l", "issn", "fatcat"]


@contextmanager
def restored_mirror(
    lines: DataFrame, inventory: DataFrame | None = None
) -> Iterator[Mirror]:
    """Restore archived lines to a temporary mirror of gzip files for the duration of a ``with`` block."""
    with scratch_folder(lines.sparkSession, "mirror") as folder:
        yield write_mirror(lines, folder.path, inventory)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or scratch_path(spark, "tables")


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def summarize_latest_records(warehouse: Warehouse) -> DataFrame:
    """Return each id's retained record and version count, for tables deduplicated to the latest record."""
    history_df = (
        filter_snapshot_files(read_ledger(warehouse, ORIGINS))
        .groupBy("entity", "id")
        .agg(
            F.max("path").alias("path"),
            count("*").alias("versions"),
            F.min("path").alias("first_path"),
        )
    )
    latest_df = union_tables(
        [
            warehouse.read(entity).selectExpr(
                f"'{entity}' AS entity", "id", "display_name", "cited_by_count"
            )
            for entity in ENTITIES
        ]
    )
    return latest_df.join(history_df, ["entity", "id"]).select(
        "entity",
        "id",
        "path",
        "display_name",
        "cited_by_count",
        "versions",
        "first_path",
    )


def conversion_status(warehouse: Warehouse) -> DataFrame:
    """Return the run that finished each entity, with its main table's row and distinct id counts.

    The conversion must be complete.
    """
    return union_tables(
        [
            warehouse.read(entity).selectExpr(
                f"'{entity}' AS entity",
                f"{warehouse.notes[entity_metadata_key(entity)]['run']} AS finished_in_run",
                "count(*) AS main_rows",
                "count(DISTINCT id) AS distinct_ids",
            )
            for entity in ENTITIES
        ]
    )


def flatten_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert all seven entities into the 33 tables, and return each table's row count."""
    warehouse = _convert(spark, data_dir, output, ENTITIES)
    names = [table.name for table in CORE_TABLES]
    table_dfs = [
        warehouse.read(name).selectExpr(f"'{name}' AS table_name", "1 AS weight")
        for name in names
    ]
    zero_counts_df = create_local_df(
        spark, [(name, 0) for name in names], "table_name string, weight int"
    )
    return (
        reduce(DataFrame.union, table_dfs, zero_counts_df)
        .groupBy("table_name")
        .agg(F.sum("weight").alias("row_count"))
    )


def flatten_works(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert works into the works table and its twelve child tables. Duplicate ids are kept."""
    return _convert(spark, data_dir, output, ["works"]).read("works")


def flatten_authors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert authors into the authors table and its two child tables. Duplicate ids are kept."""
    return _convert(spark, data_dir, output, ["authors"]).read("authors")


def flatten_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the first record of each topic into a row with its subfield, field and domain."""
    return _convert(spark, data_dir, output, ["topics"]).read("topics")


def flatten_concepts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the first record of each concept into the concepts table and its four child tables."""
    return _convert(spark, data_dir, output, ["concepts"]).read("concepts")


def flatten_institutions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the first record of each institution into the institutions table and its four child tables."""
    return _convert(spark, data_dir, output, ["institutions"]).read("institutions")


def flatten_publishers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the first record of each publisher into the publishers table and its two child tables."""
    return _convert(spark, data_dir, output, ["publishers"]).read("publishers")


def flatten_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the first record of each journal or repository into the sources table and its two child tables."""
    return _convert(spark, data_dir, output, ["sources"]).read("sources")


def flatten_first_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_entity: int = 2,
) -> DataFrame:
    """Convert the first files of each entity as a sample, and return record and main table row counts per file."""
    warehouse = _convert(
        spark, data_dir, output, ENTITIES, files_per_entity=files_per_entity
    )
    origins_df = read_ledger(warehouse, ORIGINS)
    first_seen_df = (
        filter_snapshot_files(origins_df, CATALOG_ENTITIES)
        .groupBy("entity", "id")
        .agg(F.min("path").alias("path"))
    )
    main_row_count = when(
        col("entity").isin(*CATALOG_ENTITIES), col("firsts")
    ).otherwise(col("records"))
    return (
        filter_snapshot_files(read_ledger(warehouse, FILES))
        .join(
            origins_df.groupBy("path").agg(count("*").alias("records")), "path", "left"
        )
        .join(
            first_seen_df.groupBy("path").agg(count("*").alias("firsts")),
            "path",
            "left",
        )
        .fillna(0, ["records", "firsts"])
        .select("entity", "path", "records", main_row_count.alias("main_rows"))
    )


def rebuild_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all tables from the latest record for each id, and summarize the retained records."""
    return summarize_latest_records(
        _convert(spark, data_dir, output, ENTITIES, keep=LATEST)
    )


def flatten_recent_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert only the files that the last sync added or rewrote, and summarize the records in that delta."""
    corpus = Corpus(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    with restored_mirror(corpus.lines(), corpus.listing("current")) as mirror:
        convert_recent(mirror, warehouse, processed=corpus.listing("previous"))
    if "works" not in warehouse:
        schema = "entity string, id string, path string, display_name string, cited_by_count int, versions bigint"
        return create_local_df(spark, [], schema)
    return summarize_latest_records(warehouse).drop("first_path")


def snapshot_to_coauthors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    author_id: str = DEFAULT_AUTHOR,
) -> DataFrame:
    """Run the end-to-end pipeline from gzip files to sorted tables, and return one author's collaborators."""
    with restored_mirror(Corpus(spark, data_dir).lines("works", "authors")) as mirror:
        return collaborators_from_snapshot(
            spark, mirror.root, resolve_output_folder(spark, output), author_id
        )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine every invalid line with its source position and rejection reason, without running a conversion."""
    lines = repartition_small_input(
        Corpus(spark, data_dir).lines(), *SOURCE_POSITION_COLUMNS
    )
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    with warehouse.draft() as draft:
        draft.write(
            QUARANTINE, get_rejected_lines(parse_lines(lines)).hint("rebalance")
        )
    if strict:
        raise_on_bad_json(warehouse.read(QUARANTINE))
    return warehouse.read(QUARANTINE)


def flatten_work_authorships(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract one row per work, author and institution; an author with no institution still gets one row."""
    return _extract(spark, data_dir, output, ["works_authorships"]).read(
        "works_authorships"
    )


def flatten_work_mesh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract one row per work and Medical Subject Heading (MeSH)."""
    return _extract(spark, data_dir, output, ["works_mesh"]).read("works_mesh")


def flatten_work_funders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract one row per work and funder."""
    return _extract(spark, data_dir, output, ["works_funders"]).read("works_funders")


def flatten_institution_geo(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the location and coordinates of each institution that has geographic data."""
    return _extract(spark, data_dir, output, ["institutions_geo"]).read(
        "institutions_geo"
    )


def flatten_work_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the primary, best open-access and listed locations of works, tagged by table name."""
    names = ["works_primary_locations", "works_best_oa_locations", "works_locations"]
    return _union_by_table(_extract(spark, data_dir, output, names), names)


def flatten_work_subjects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the scored topics and concepts of works, tagged by table name."""
    names = ["works_topics", "works_concepts"]
    return _union_by_table(
        _extract(spark, data_dir, output, names), names, "work_id", "subject_id"
    )


def flatten_work_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the edges of the citation and recommendation graphs, tagged by table name."""
    names = ["works_referenced_works", "works_related_works"]
    return _union_by_table(
        _extract(spark, data_dir, output, names), names, "work_id", "target_id"
    )


def flatten_work_biblio_access(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the bibliographic (volume and page) and open-access details of works, tagged by table name."""
    names = ["works_biblio", "works_open_access"]
    return _union_by_table(_extract(spark, data_dir, output, names), names)


def flatten_catalog_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the links between concepts and between institutions, tagged by table name."""
    names = [
        "concepts_ancestors",
        "concepts_related_concepts",
        "institutions_associated_institutions",
    ]
    return _union_by_table(
        _extract(spark, data_dir, output, names), names, "from_id", "to_id"
    )


def flatten_external_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the external identifiers of the six entities that have them, with one column per scheme."""
    identifiers_df = _union_by_entity(
        _extract(spark, data_dir, output, ID_TABLES), ID_TABLES
    )
    return identifiers_df.select("entity", "entity_id", *ID_SCHEMES)


def flatten_counts_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the yearly counts of the five entities that have them."""
    return _union_by_entity(_extract(spark, data_dir, output, YEAR_TABLES), YEAR_TABLES)


def _convert(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    entities: Sequence[str],
    **options,
) -> Warehouse:
    with restored_mirror(Corpus(spark, data_dir).lines(*entities)) as mirror:
        return convert(
            spark,
            mirror,
            resolve_output_folder(spark, output),
            tables=tables_of(*entities),
            **options,
        )


def _extract(
    spark: SparkSession, data_dir: str, output: str | None, names: Sequence[str]
) -> Warehouse:
    lines = Corpus(spark, data_dir).lines(
        *sorted({TABLES[name].entity for name in names})
    )
    return extract_tables(lines, resolve_output_folder(spark, output), names)


def _union_by_table(
    warehouse: Warehouse, names: Sequence[str], *column_aliases: str
) -> DataFrame:
    """Union tables, adding a ``table_name`` column and renaming their leading columns to ``column_aliases``."""

    def read_with_table_name(name: str) -> DataFrame:
        renamed_df = warehouse.read(name).withColumnsRenamed(
            dict(zip(TABLES[name].columns, column_aliases))
        )
        return renamed_df.selectExpr(f"'{name}' AS table_name", "*")

    return union_tables([read_with_table_name(name) for name in names])


def _union_by_entity(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    combined_df = _union_by_table(warehouse, names, "entity_id")
    return combined_df.selectExpr(
        "substring_index(table_name, '_', 1) AS entity", *combined_df.columns[1:]
    )
