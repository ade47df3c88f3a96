"""Parse raw JSON lines into typed records and flatten them into table rows.

Lines are parsed with a schema derived from the requested columns; all other keys are skipped.
Nearly every line matches that schema and needs only one typed pass. Lines that do not, such as those
with a quoted number, are reparsed with the slower type coercion rules. Each resulting record contains
the main table's columns and one array per child table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citeloom import settings
from citeloom.functions.json_values import (
    JSON_OPTIONS,
    JsonValue,
    let,
    parse_strict_json,
    split_long_keys,
    restore_long_keys,
)
from citeloom.model import ENTITIES, Field, Table
from citeloom.model.declare import text
from citeloom.model.shapes import (
    ListShape,
    NonEmptyShape,
    Shape,
    build_shape,
    struct_type,
)
from citeloom.model.tables import CANONICAL_ID

LINE_SCHEMA = "path string, line_no bigint, line string"

# A line's position in the source files. Sorting by these columns gives snapshot order.
SOURCE_POSITION_COLUMNS = ("path", "line_no")

# Parse status of a line.
RECORD = "record"
BLANK = "blank"
BAD_JSON = "bad_json"
NO_ID = "no_id"

_TRIMMED_LINE_EXPR = r"btrim(json, ' \t\r\n\u000B\u000C')"


class BadLineError(ValueError):
    """Raised in strict mode when a line is not a valid JSON object."""


def filter_snapshot_files(
    df: DataFrame, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Keep rows whose ``path`` matches ``data/<entity>/<folder>/<name>.gz`` and add an ``entity`` column."""
    # The prefix checks repeat part of the pattern in a form that supports Parquet predicate pushdown.
    prefix_filter = " OR ".join(
        f"startswith(path, 'data/{entity}/')" for entity in entities
    )
    filtered_df = df.filter(
        rf"({prefix_filter}) AND path RLIKE r'^data/[^/]+/[^/]+/[^/]+\.gz\z'"
    )
    return filtered_df.selectExpr(
        "split_part(path, '/', 2) AS entity", *(c for c in df.columns if c != "entity")
    )


def parse_lines(
    lines_df: DataFrame,
    fields: Mapping[str, Field] | None = None,
    child_tables: Iterable[Table] = (),
) -> DataFrame:
    """Parse each line, adding ``status``, ``id``, the requested ``fields`` and one array column per child table."""
    spark = lines_df.sparkSession
    # Use the last value of a duplicate JSON key; by default VARIANT rejects the line. Spark only reads this
    # setting when the caller triggers an action, so it must stay enabled.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = text("id") | dict(fields or {})
    child_tables = list(child_tables)
    members = dict(build_shape(fields.values()).members)
    for table in child_tables:
        item_shape = build_shape(_resolve_source_fields(spark, table).values())
        shape = (
            ListShape(item_shape)
            if table.is_list
            else item_shape if table.required else NonEmptyShape(item_shape)
        )
        members |= {key: shape for key in sorted(table.record_keys)}

    def build_path_expr(path: str) -> str:
        key, dot, nested_path = path.partition(".")
        return _top_level_field_expr(key, members[key]) + dot + nested_path

    def build_column_expr(field: Field) -> str:
        expr = (
            _json_in_source_order(field.path)
            if field.kind.keeps_key_order
            else build_path_expr(field.path)
        )
        if field.fallback:
            expr = f"coalesce(nullif({expr}, ''), {build_path_expr(field.fallback)})"
        return field.kind.finish.format(expr)

    def build_array_expr(table: Table) -> str:
        expr = build_path_expr(table.source)
        if table.fallback:
            return f"if(size({expr}) > 0, {expr}, {build_path_expr(table.fallback)})"
        return expr if table.is_list else f"array({expr})"

    select_exprs = [
        *lines_df.columns,
        rf"""CASE WHEN doc.id != '' THEN '{RECORD}' WHEN doc IS NOT NULL THEN '{NO_ID}'
                  WHEN line RLIKE r'\S' THEN '{BAD_JSON}' ELSE '{BLANK}' END AS status""",
        *(f"{build_column_expr(field)} AS {name}" for name, field in fields.items()),
        *(f"{build_array_expr(table)} AS {table.name}" for table in child_tables),
    ]
    preprocessed_df = lines_df.selectExpr("*", f"{split_long_keys('line')} AS json")
    # The explode blocks predicate pushdown, which would make downstream filters parse each line again.
    return preprocessed_df.selectExpr(
        "*", f"explode(array({_parse_document_expr(members)})) AS doc"
    ).selectExpr(*select_exprs)


def parse_for_tables(lines_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Parse the fields required by ``tables``, which must belong to the same entity."""
    fields = next((table.fields for table in tables if table.is_main), None)
    return parse_lines(
        lines_df, fields, [table for table in tables if not table.is_main]
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("status") == RECORD).drop("status", "line")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return quarantine rows for lines that are neither blank nor valid records."""
    rejected_df = parsed_df.filter(col("status").isin(BAD_JSON, NO_ID))
    return rejected_df.selectExpr(
        "entity", *SOURCE_POSITION_COLUMNS, "status AS reason", "line"
    )


def raise_on_bad_json(rejected_df: DataFrame) -> None:
    """Raise :class:`BadLineError` for the first rejected line that is not a valid JSON object."""
    first_bad_line = (
        rejected_df.filter(col("reason") == BAD_JSON)
        .select(*SOURCE_POSITION_COLUMNS)
        .orderBy(*SOURCE_POSITION_COLUMNS)
        .first()
    )
    if first_bad_line:
        raise BadLineError(
            f"line {first_bad_line.line_no} of {first_bad_line.path} is no JSON object"
        )


def flatten_records(
    records_df: DataFrame,
    table: Table,
    with_ordinal: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Flatten records into the rows of ``table``, passing through the record columns named in ``carry``.

    If ``with_ordinal`` is set, include each row's array index as ``ordinal``.
    """
    extra_columns = [*carry, "ordinal"] if with_ordinal else carry
    if table.is_main:
        return records_df.withColumn("ordinal", lit(0)).select(
            *table.columns, *extra_columns
        )
    field_exprs = [
        f"{field.kind.finish.format(f'item.{field.path}' if field.path else 'item')} AS {name}"
        for name, field in _resolve_source_fields(
            records_df.sparkSession, table
        ).items()
    ]
    exploded_df = records_df.selectExpr(
        f"id AS {table.key}", *carry, f"posexplode({table.name}) AS (ordinal, item)"
    )
    flattened_df = exploded_df.filter("item IS NOT NULL").selectExpr(
        table.key, *field_exprs, *extra_columns
    )
    return (
        flattened_df.filter(f"{table.required} != ''")
        if table.required
        else flattened_df
    )


def required_json_paths(spark: SparkSession, table: Table) -> set[str]:
    """Return the dotted JSON paths that a table reads, using the session's configured catalog ID key."""
    return replace(table, fields=_resolve_source_fields(spark, table)).key_paths


def _resolve_source_fields(spark: SparkSession, table: Table) -> Mapping[str, Field]:
    if CANONICAL_ID not in table.fields:
        return table.fields
    return {
        **table.fields,
        CANONICAL_ID: replace(
            table.fields[CANONICAL_ID], path=settings.OWN_ID_KEY.get(spark)
        ),
    }


def _parse_document_expr(members: Mapping[str, Shape]) -> str:
    """Build SQL that parses a line into a struct of ``members``, or null if it is not a JSON object.

    Members without a ``regular_type`` are parsed as VARIANT.
    """
    strict_types = {
        key: member.regular_type or "variant" for key, member in members.items()
    }
    # STRING and VARIANT accept any value, so the fallback schema only fails if the line is not a JSON object.
    lenient_types = {
        key: "string" if sql_type == "string" else "variant"
        for key, sql_type in strict_types.items()
    }

    def coerce_field(key: str) -> str:
        return (
            f"loose.{key}"
            if lenient_types[key] == strict_types[key]
            else members[key].rule(JsonValue(f"loose.{key}"))
        )

    struct_args = ", ".join(f"'{key}', {coerce_field(key)}" for key in members)
    fallback_expr = let(
        "loose",
        parse_strict_json(_TRIMMED_LINE_EXPR, struct_type(lenient_types)),
        f"if(loose IS NULL, NULL, named_struct({struct_args}))",
    )
    return f"coalesce({parse_strict_json('json', struct_type(strict_types))}, {fallback_expr})"


def _top_level_field_expr(key: str, shape: Shape) -> str:
    """Build SQL that reads a top-level field of the parsed line and coerces it to ``shape``."""
    expr = f"doc.{key}"
    if not shape.regular_type:
        return shape.rule(JsonValue(expr))
    if not isinstance(shape, NonEmptyShape):
        return expr
    # An all-null struct may have come from ``{}``. Reparse only if the line contains an empty object.
    non_empty_checks = [
        f"{expr}.{member} IS NOT NULL" for member in shape.content.members
    ]
    non_empty_checks += [
        r"NOT line RLIKE r'\{\s*\}'",
        f"size({_reparse_field_expr(key, 'map<string,string>')}) > 0",
    ]
    return f"if({expr} IS NOT NULL AND ({' OR '.join(non_empty_checks)}), {expr}, NULL)"


def _json_in_source_order(key: str) -> str:
    """Build SQL that returns a top-level field as JSON text, preserving key order.

    Parsing as STRING preserves key order, whereas VARIANT sorts keys. However, it also strips the
    quotes from string values, so the rare lines that may be affected are reparsed.
    """
    is_container = (
        rf"""left(doc.{key}, 1) IN ('[', '{{') AND NOT line RLIKE r'"{key}"\s*:\s*"'"""
    )
    parsed_expr = restore_long_keys(f"doc.{key}")
    return f"if(doc.{key} IS NULL OR {is_container}, {parsed_expr}, to_json({_reparse_field_expr(key, 'variant')}))"


def _reparse_field_expr(key: str, sql_type: str) -> str:
    # Wrapping the parse in a lambda stops Spark from hoisting it out of its conditional branch.
    return let(
        "again",
        _TRIMMED_LINE_EXPR,
        f"from_json(again, '{key} {sql_type}', {JSON_OPTIONS}).{key}",
    )
