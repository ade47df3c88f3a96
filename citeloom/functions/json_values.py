"""Type coercion rules that convert loosely typed JSON to typed columns without failing the job.

Each rule builds a Spark SQL expression from a :class:`JsonValue`. Values are stored as VARIANT because it
preserves their JSON type and isolates a malformed element, whereas a typed ``from_json`` discards
the entire enclosing array.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

OBJECTS_WITH_ID = "array<struct<id:string>>"

_DECIMAL = r"r'^-?\d+(\.\d+)?\z'"
_NUMBER = r"r'^-?\d+(\.\d+)?([eE][+-]?\d+)?\z'"

# from_json options: standard JSON only, with no limit on string length, number length or nesting depth.
JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647',
                      'maxNumLen', '2147483647', 'maxNestingDepth', '2147483647',
                      'columnNameOfCorruptRecord', 'error')"""

# Random string that will not occur in the input.
_SENTINEL = uuid.uuid4().hex

# Spark's parser rejects longer keys and the limit is not configurable. The marker ends one key and starts the next.
_MAX_KEY_LENGTH = 50_000
_KEY_SPLIT_MARKER = f'{_SENTINEL}":null,"{_SENTINEL}'


@dataclass(frozen=True)
class JsonValue:
    """A reference to a JSON path within a VARIANT expression."""

    variant: str
    path: str = "$"

    def at(self, subpath: str) -> JsonValue:
        """Return the nested value at the dot-separated ``subpath``, or this value if ``subpath`` is empty."""
        return JsonValue(self.variant, f"{self.path}.{subpath}") if subpath else self

    def get(self, sql_type: str) -> str:
        """Extract the value as ``sql_type``, or null if it is missing or cannot be cast."""
        return f"try_variant_get({self.variant}, '{self.path}', '{sql_type}')"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_strict_json(json_expr: str, sql_type: str) -> str:
    """Parse ``json_expr`` as exactly one standard JSON value of ``sql_type``, returning null otherwise.

    ``from_json`` alone ignores trailing content and returns partial results, so the input is wrapped in
    an envelope with two sentinel keys. These parse as the only two keys of one object only if the input
    is exactly one value, and a partial result shows up in the envelope's corrupt record column.
    """
    envelope = f"""concat('{{"sealed":{{"<{_SENTINEL}":', {json_expr}, ',"{_SENTINEL}>":null}}}}')"""
    is_valid = f"parsed.error IS NULL AND map_keys(parsed.sealed) = array('<{_SENTINEL}', '{_SENTINEL}>')"
    return let(
        "parsed",
        f"from_json({envelope}, 'sealed map<string,{sql_type}>, error string', {JSON_OPTIONS})",
        f"CASE WHEN {is_valid} THEN map_values(parsed.sealed)[0] END",
    )


def split_long_keys(json_expr: str) -> str:
    """Split JSON keys that may exceed the parser's length limit into several keys by inserting markers."""
    tokens = rf"""regexp_extract_all({json_expr}, r'"(?:[^"\\]++|\\.)*+(?:"\s*+:?)?|[^"]++', 0)"""
    # Never split inside an escape sequence or a surrogate pair.
    chunk_re = (
        r"""r'(?:\\u[dD][89abAB]\w\w\\u\w{4}|\\u\w{4}|\\.|[^"\\]){1,8000}+(?!\z)'"""
    )
    is_long_key = f"""startswith(token, '"') AND endswith(token, ':') AND octet_length(token) > {_MAX_KEY_LENGTH}"""
    split = rf"""regexp_replace(regexp_replace(token, r'"[ \t\r\n]+:\z', '":'), {chunk_re}, '$0{_KEY_SPLIT_MARKER}')"""
    rewritten = f"array_join(transform({tokens}, token -> if({is_long_key}, {split}, token)), '')"
    return (
        f"if(octet_length({json_expr}) > {_MAX_KEY_LENGTH}, {rewritten}, {json_expr})"
    )


def restore_long_keys(json_expr: str) -> str:
    """Undo :func:`split_long_keys` in a JSON string. The keys must still be in their original order."""
    return f"replace({json_expr}, '{_KEY_SPLIT_MARKER}')"


def restore_map_entries(parsed_map: str) -> str:
    """Return the (key, value) entries of a map parsed from :func:`split_long_keys` output, rejoining split keys."""
    keys = f"replace(array_join(map_keys({parsed_map}), '<{_SENTINEL}>'), '{_SENTINEL}<{_SENTINEL}>{_SENTINEL}')"
    entries = f"filter(map_entries({parsed_map}), part -> part.key = '{_SENTINEL}' OR NOT endswith(part.key, '{_SENTINEL}'))"
    restored = f"zip_with(split({keys}, '<{_SENTINEL}>'), {entries}.value, (key, value) -> struct(key, value))"
    return f"if(map_contains_key({parsed_map}, '{_SENTINEL}'), {restored}, map_entries({parsed_map}))"


def as_text(value: JsonValue) -> str:
    """Return strings unchanged and other values as JSON, formatting fractional numbers as ``from_json`` does."""
    # VARIANT stores both fractional numbers and integers beyond 64 bits as decimals, and drops trailing zeros.
    has_fraction = f"""spelt RLIKE {_DECIMAL} AND startswith(schema_of_variant({value.get("variant")}), 'DECIMAL')
        AND (contains(spelt, '.') OR try_cast(spelt AS bigint) IS NOT NULL)"""
    return let(
        "spelt",
        value.get("string"),
        f"if({has_fraction}, string(double(spelt)), spelt)",
    )


def as_whole_number(value: JsonValue, sql_type: str) -> str:
    """Truncate a quoted or unquoted number toward zero, or cast an unquoted boolean to 1 or 0; null on overflow."""
    return let(
        "digits",
        value.get("string"),
        f"""CASE WHEN digits RLIKE {_DECIMAL} THEN try_cast(substring_index(digits, '.', 1) AS {sql_type})
                 WHEN digits RLIKE {_NUMBER} THEN try_cast(try_cast(digits AS double) AS {sql_type})
                 WHEN digits IN ('true', 'false') THEN {value.get(sql_type)} END""",
    )


def as_float(value: JsonValue) -> str:
    """Cast a quoted or unquoted number to float."""
    return let(
        "digits",
        value.get("string"),
        f"CASE WHEN digits RLIKE {_NUMBER} THEN try_cast(digits AS float) END",
    )


def as_boolean(value: JsonValue) -> str:
    """Cast true, false, 1 or 0, quoted or unquoted, to boolean."""
    return f"try_element_at(map('true', true, 'false', false, '1', true, '0', false), {value.get('string')})"


def as_json(value: JsonValue) -> str:
    """Serialize the value to a JSON string."""
    return f"to_json({value.get('variant')})"


def as_joined_text(value: JsonValue) -> str:
    """Join an array's non-null elements with semicolons, returning an empty string if there are none."""
    return f"concat_ws('; ', {value.get('array<string>')})"


def as_link(value: JsonValue) -> str:
    """Extract the id from a reference given either as an object with an id or as the id itself."""
    is_object = f"{value.get('map<string,variant>')} IS NOT NULL"
    return f"if({is_object}, {as_text(value.at('id'))}, {as_text(value)})"


def as_objects_with_id(value: JsonValue) -> str:
    id_text = as_text(JsonValue("listed").at("id"))
    return f"transform({value.get('array<variant>')}, listed -> named_struct('id', {id_text}))"
