"""Data quality audits for data lost in snapshot conversion and for dangling or duplicate join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    regexp_extract,
)

from citeloom import settings
from citeloom.functions.json_values import JSON_OPTIONS, JsonValue, split_long_keys
from citeloom.functions.text import normalize_identifier
from citeloom.model import CATALOG_ENTITIES, ENTITIES, TABLES
from citeloom.model.declare import Field, ColumnType, boolean, integer, text
from citeloom.operators.joins import SkewJoin
from citeloom.operators.sizing import repartition_small_input
from citeloom.operators.versions import FIRST, deduplicate_by_key
from citeloom.sources.corpus import Corpus
from citeloom.sources.literals import create_local_df
from citeloom.sources.records import (
    BAD_JSON,
    BLANK,
    NO_ID,
    SOURCE_POSITION_COLUMNS,
    RECORD,
    filter_snapshot_files,
    required_json_paths,
    filter_valid_records,
    parse_lines,
)
from citeloom.sources.scratch import save

# Foreign keys of the loaded tables, as table.column, mapped to the entity they reference.
LINKS = {
    "works_authorships.work_id": "works",
    "works_authorships.author_id": "authors",
    "works_authorships.institution_id": "institutions",
    "works_referenced_works.work_id": "works",
    "works_referenced_works.referenced_work_id": "works",
    "works_topics.topic_id": "topics",
    "works_primary_locations.source_id": "sources",
    "authors.last_known_institution": "institutions",
}


def audit_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot file's lines by parse status, plus its duplicate and late records.

    A record is late if its ``updated_date`` is earlier than its partition date.
    """
    parsed = parse_lines(
        repartition_small_input(
            Corpus(spark, data_dir).lines(), *SOURCE_POSITION_COLUMNS
        ),
        text("updated_date"),
    )
    record_date = regexp_extract("updated_date", r"^\d{4}-\d\d-\d\d", 0)
    partition_date = regexp_extract("path", r"/updated_date=(\d{4}-\d\d-\d\d)/", 1)
    is_record = col("status") == RECORD
    is_late = is_record & (record_date != "") & (record_date < partition_date)
    lines = save(
        parsed.select("entity", "path", "status", "id", is_late.alias("is_late"))
    )

    status_columns = {
        BLANK: "blank_lines",
        BAD_JSON: "bad_lines",
        NO_ID: "idless_lines",
        RECORD: "records",
    }
    file_stats = lines.groupBy("path", "entity").agg(
        count("*").alias("line_count"),
        *(
            count_if(col("status") == status).alias(name)
            for status, name in status_columns.items()
        ),
        count_if("is_late").alias("late_records"),
    )
    first_occurrences = (
        lines.filter(is_record).groupBy("entity", "id").agg(F.min("path").alias("path"))
    )
    return (
        file_stats.join(first_occurrences.groupBy("path").count(), "path", "left")
        .withColumn("repeated_records", expr("records - coalesce(count, 0)"))
        .select(
            "path",
            "entity",
            "line_count",
            *status_columns.values(),
            "repeated_records",
            "late_records",
        )
    )


def audit_value_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, accepted and rejected values for each numeric and boolean column of the main tables.

    ``total`` is the sum of the accepted values after coercion, with true counted as 1.
    """
    corpus = Corpus(spark, data_dir)
    lines = corpus.lines()

    def audit_entity(entity: str) -> DataFrame:
        fields = TABLES[entity].fields.items()
        typed_fields = {
            name: _with_presence_flag(field)
            for name, field in fields
            if field.kind in (integer, boolean)
        }
        records = filter_valid_records(
            parse_lines(
                repartition_small_input(
                    filter_snapshot_files(lines, [entity]), *SOURCE_POSITION_COLUMNS
                ),
                typed_fields,
            )
        )
        if entity in CATALOG_ENTITIES:
            records = deduplicate_by_key(
                records, ["id"], SOURCE_POSITION_COLUMNS, FIRST
            )
        agg_exprs = [
            f"""struct('{entity}' AS entity, '{name}' AS field, count_if(NOT {name}.is_there) AS missing,
                       count({name}.value) AS accepted, count_if({name}.is_there) - count({name}.value) AS rejected,
                       coalesce(sum(bigint({name}.value)), 0) AS total)"""
            for name in typed_fields
        ]
        return records.selectExpr(f"array({', '.join(agg_exprs)}) AS tallies").select(
            inline("tallies")
        )

    return reduce(DataFrame.union, map(audit_entity, ENTITIES))


def _with_presence_flag(field: Field) -> Field:
    """Wrap a field so that it parses to a struct of a presence flag and the coerced value."""

    def build_struct_sql(value: JsonValue) -> str:
        return f"named_struct('is_there', {value.get('string')} IS NOT NULL, 'value', {field.kind.rule(value)})"

    return Field(
        ColumnType(
            f"struct<is_there:boolean,value:{field.kind.sql_type}>", build_struct_sql
        ),
        field.path,
    )


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and files containing each JSON key per entity, and flag whether a table reads the key.

    Conversion ignores unknown keys and fills missing ones with null, so a field that the provider adds or
    renames goes unnoticed. This audit reports it as an unread key, or as an expected key with no records.
    Keys nested in objects and arrays that tables read are listed by path, e.g. ``authorships.author.id``.
    """
    declared_keys = sorted(
        {
            (table.entity, key, True)
            for table in TABLES.values()
            for key in required_json_paths(spark, table)
        }
    )
    parents = sorted(
        {
            f"{entity}.{key.rpartition('.')[0]}"
            for entity, key, _ in declared_keys
            if "." in key
        }
    )
    parsed = parse_lines(
        repartition_small_input(
            Corpus(spark, data_dir).lines(), *SOURCE_POSITION_COLUMNS
        )
    ).filter(col("status") == RECORD)
    records = parsed.withColumn(
        "record", expr(split_long_keys("substring(line, instr(line, '{'))"))
    )
    key_paths_sql = _nested_key_paths(
        "record",
        "''",
        parents,
        depth=max(key.count(".") for _, key, _ in declared_keys),
    )
    observed = (
        records.selectExpr(
            "entity", "path", f"explode(array_distinct({key_paths_sql})) AS key"
        )
        .groupBy("entity", "key")
        .agg(
            count("*").alias("records"),
            count_distinct("path").alias("files"),
            F.min("path").alias("first_path"),
            F.max("path").alias("last_path"),
        )
    )
    declared = create_local_df(
        spark, declared_keys, "entity string, key string, is_read boolean"
    )
    return declared.join(observed, ["entity", "key"], "full").fillna(
        {"is_read": False, "records": 0, "files": 0}
    )


def _nested_key_paths(
    json: str, prefix: str, parents: Sequence[str], depth: int
) -> str:
    """Build SQL that lists a JSON object's key paths, recursing into the objects and arrays at ``parents``."""
    entry, item = f"entry_{depth}", f"item_{depth}"
    path = f"concat({prefix}, {entry}.key)"
    paths = f"array({path})"
    if depth:
        parsed_array = f"from_json({entry}.value, 'array<string>', {JSON_OPTIONS})"
        items = f"if(startswith({entry}.value, '['), coalesce({parsed_array}, array()), array({entry}.value))"
        child_paths = _nested_key_paths(
            item, f"concat({path}, '.')", parents, depth - 1
        )
        is_parent = f"concat(entity, '.', {path}) IN ({', '.join(map(repr, parents))})"
        paths = f"if({is_parent}, concat({paths}, flatten(transform({items}, {item} -> {child_paths}))), {paths})"
    entries = f"map_entries(from_json({json}, 'map<string,string>', {JSON_OPTIONS}))"
    return f"coalesce(if(startswith({json}, '{{'), flatten(transform({entries}, {entry} -> {paths})), NULL), array())"


def audit_dangling_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each foreign key, the rows that a join would drop (dangling) or duplicate (ambiguous).

    Both sides are pre-aggregated by id, so a hot key contributes only one row to the join.
    """
    corpus = Corpus(spark, data_dir)

    def read_foreign_keys(link: str) -> DataFrame:
        table, column = link.split(".")
        return corpus.table(table).selectExpr(
            f"'{link}' AS link", f"'{LINKS[link]}' AS entity", f"{column} AS id"
        )

    def read_parent_ids(entity: str) -> DataFrame:
        if entity in corpus.warehouse:
            return corpus.table(entity).selectExpr(f"'{entity}' AS entity", "id")
        return filter_valid_records(parse_lines(corpus.lines(entity))).select(
            "entity", "id"
        )

    fk_counts = (
        reduce(DataFrame.union, map(read_foreign_keys, LINKS))
        .groupBy("link", "entity", "id")
        .agg(count("*").alias("uses"))
    )
    parents = reduce(DataFrame.union, map(read_parent_ids, sorted(set(LINKS.values()))))
    link_stats = (
        fk_counts.join(
            parents.groupBy("entity", "id").agg(count("*").alias("parents")),
            ["entity", "id"],
            "left",
        )
        .withColumn("dangles", expr("id IS NOT NULL AND parents IS NULL"))
        .groupBy("link")
        .agg(
            F.sum("uses").alias("row_count"),
            expr("sum(uses) FILTER (WHERE id IS NULL) AS null_rows"),
            expr("sum(uses) FILTER (WHERE dangles) AS dangling_rows"),
            count_if("dangles").alias("dangling_ids"),
            expr("sum(uses) FILTER (WHERE parents > 1) AS ambiguous_rows"),
        )
    )
    return (
        create_local_df(spark, [(link,) for link in LINKS], "link string")
        .join(link_stats, "link", "left")
        .fillna(0)
    )


def works_sharing_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works that share a normalized DOI, each with the size and minimum work id of its duplicate group."""
    doi_key = normalize_identifier(col("doi"), settings.DOI_PREFIX.get(spark))
    work_dois = (
        Corpus(spark, data_dir)
        .table("works")
        .select(doi_key.alias("doi_key"), col("id").alias("work_id"))
        .dropna()
    )
    members = work_dois.distinct()
    groups = members.groupBy("doi_key").agg(
        count("*").alias("group_size"), F.min("work_id").alias("least_work_id")
    )
    return SkewJoin(work_dois, "doi_key").join(members, groups.filter("group_size > 1"))
