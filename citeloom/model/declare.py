"""A small DSL for declaring table schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from citeloom.functions import json_values
from citeloom.functions.json_values import JsonValue

LARGE_ROW_GROUP = 100_000
SMALL_ROW_GROUP = 50_000


@dataclass(frozen=True)
class ColumnType:
    """A column type and its conversion from JSON.

    Call an instance to declare columns of that type: ``text("doi", source_id="source.id")`` reads
    ``doi`` from the key of the same name and ``source_id`` from a nested key.

    Attributes:
        rule: builds the SQL expression that converts an arbitrary JSON value.
        regular_type: the ``from_json`` type that gives the same result as ``rule`` for a well-typed value.
        finish: a SQL template that post-processes the result of either parsing method.
        keeps_key_order: whether the column is the JSON text of a top-level value whose key order must be preserved.
    """

    sql_type: str
    rule: Callable[[JsonValue], str]
    regular_type: str | None = None
    finish: str = "{0}"
    keeps_key_order: bool = False

    def __call__(self, *names: str, **paths: str) -> dict[str, Field]:
        return {
            name: Field(self, path)
            for name, path in [*zip(names, names), *paths.items()]
        }


@dataclass(frozen=True)
class Field:
    """A column's type and JSON path. ``fallback`` is read if the value at ``path`` is null or empty."""

    kind: ColumnType
    path: str
    fallback: str | None = None


text = ColumnType("string", json_values.as_text, "string")
integer = ColumnType("int", partial(json_values.as_whole_number, sql_type="int"), "int")
bigint = ColumnType(
    "bigint", partial(json_values.as_whole_number, sql_type="bigint"), "bigint"
)
real = ColumnType(
    "float",
    json_values.as_float,
    "float",
    finish="if(abs({0}) < float('inf'), {0}, NULL)",
)
boolean = ColumnType("boolean", json_values.as_boolean, "boolean")
json_text = ColumnType("string", json_values.as_json, finish="coalesce({0}, 'null')")
ordered_json_text = replace(json_text, regular_type="string", keeps_key_order=True)
optional_json_text = replace(ordered_json_text, finish="{0}")
joined_text = ColumnType("string", json_values.as_joined_text)
link = ColumnType("string", json_values.as_link)
# Explodes a list of objects into one row per non-empty id, or a single row with a null id if there are none.
exploded_id = ColumnType(
    "string",
    json_values.as_objects_with_id,
    json_values.OBJECTS_WITH_ID,
    finish="explode_outer(filter({0}.id, listed -> listed != ''))",
)


@dataclass(frozen=True)
class Table:
    """The definition of a flat table.

    An entity's main table has one row per record. A child table is built from the record's ``source``
    field: one row per element if ``is_list``, otherwise one row if the object has any key. ``fallback``
    names a list to read when ``source`` is empty. Rows whose ``required`` column is null or empty
    are dropped.

    A table is sorted by its key and ``then_sorted_by``; ``searched_by`` lists additional lookup
    columns. Among rows with a duplicate id, a greater ``newer_by`` value marks the more recent row.
    """

    name: str
    fields: Mapping[str, Field]
    source: str | None = None
    is_list: bool = False
    required: str | None = None
    fallback: str | None = None
    then_sorted_by: tuple[str, ...] = ()
    searched_by: tuple[str, ...] = ()
    newer_by: str | None = None

    @property
    def entity(self) -> str:
        return self.name.partition("_")[0]

    @property
    def is_main(self) -> bool:
        return self.source is None

    @property
    def key(self) -> str:
        """The column that holds the record's id."""
        return "id" if self.is_main else f"{self.entity.removesuffix('s')}_id"

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.fields]

    @property
    def schema(self) -> str:
        column_defs = [
            f"{name} {field.kind.sql_type}" for name, field in self.fields.items()
        ]
        return ", ".join([f"{self.key} string", *column_defs])

    @property
    def record_keys(self) -> set[str]:
        """The top-level record keys that the table reads."""
        if not self.is_main:
            return {self.source, self.fallback} - {None}
        paths = {
            path
            for field in self.fields.values()
            for path in (field.path, field.fallback)
            if path
        }
        return {"id", *(path.partition(".")[0] for path in paths)}

    @property
    def key_paths(self) -> set[str]:
        """The dotted paths of the keys that the table reads at any depth. Lists add no path segment."""
        paths = {"id"} | self.record_keys
        for field in self.fields.values():
            segments = [
                *filter(None, field.path.split(".")),
                *(["id"] if field.kind is exploded_id else []),
            ]
            for prefix in [[]] if self.is_main else [[key] for key in self.record_keys]:
                paths.update(accumulate(prefix + segments, "{}.{}".format))
        return paths

    @property
    def sort_keys(self) -> tuple[str, ...]:
        return (self.key, *self.then_sorted_by)

    @property
    def row_group_rows(self) -> int:
        return (
            LARGE_ROW_GROUP
            if self.entity == "works" or self.name == "authors"
            else SMALL_ROW_GROUP
        )

    @property
    def precedence(self) -> list[str]:
        """The columns used to rank rows with a duplicate id, in priority order."""
        return sorted(self.fields, key=lambda name: name != self.newer_by)

    def only(self, columns: Iterable[str]) -> Table:
        """Return a column-pruned definition that yields the same rows, so parsing can skip unused fields."""
        selected_columns = {*columns, self.required}
        selected_fields = {
            name: field
            for name, field in self.fields.items()
            if name in selected_columns or field.kind is exploded_id
        }
        return replace(self, fields=selected_fields)
