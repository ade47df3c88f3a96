"""The nested schema needed to read a set of declared columns from a JSON value."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from citeloom.functions.json_values import JsonValue
from citeloom.model.declare import Field, ColumnType


@dataclass(frozen=True)
class ObjectShape:
    members: dict[str, Shape]

    @property
    def regular_type(self) -> str | None:
        """The ``from_json`` type for a well-typed value, or None if any member lacks one."""
        types = {key: member.regular_type for key, member in self.members.items()}
        return struct_type(types) if all(types.values()) else None

    def rule(self, value: JsonValue) -> str:
        """Build the SQL that converts any JSON value to this shape. Non-objects yield all-null members."""
        members = (
            f"'{key}', {member.rule(value.at(key))}"
            for key, member in self.members.items()
        )
        return f"named_struct({', '.join(members)})"


@dataclass(frozen=True)
class ListShape:
    element: Shape

    @property
    def regular_type(self) -> str | None:
        return self.element.regular_type and f"array<{self.element.regular_type}>"

    def rule(self, value: JsonValue) -> str:
        element_expr = self.element.rule(JsonValue("element"))
        return f"transform({value.get('array<variant>')}, element -> if(is_variant_null(element), NULL, {element_expr}))"


@dataclass(frozen=True)
class NonEmptyShape:
    """An object that parses as null unless it has at least one key. Unknown and null-valued keys count."""

    content: ObjectShape

    @property
    def regular_type(self) -> str | None:
        return self.content.regular_type

    def rule(self, value: JsonValue) -> str:
        return f"if(size({value.get('map<string,variant>')}) > 0, {self.content.rule(value)}, NULL)"


Shape = ColumnType | ObjectShape | ListShape | NonEmptyShape


def struct_type(types: dict[str, str]) -> str:
    return (
        "struct<"
        + ",".join(f"{key}:{sql_type}" for key, sql_type in types.items())
        + ">"
    )


def build_shape(fields: Iterable[Field]) -> Shape:
    """Build the shape that covers all field paths. A field with an empty path refers to the value itself."""
    root = ObjectShape({})
    for field in fields:
        if not field.path:
            return field.kind
        for path in filter(None, (field.path, field.fallback)):
            *parents, key = path.split(".")
            node = root
            for parent in parents:
                node = node.members.setdefault(parent, ObjectShape({}))
            node.members[key] = field.kind
    return root
