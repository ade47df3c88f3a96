"""Test record parsing and type coercion. All input lines, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col

from citeloom import settings
from citeloom.functions.text import (
    abstract,
    parse_iso_date,
    normalize_identifier,
    parse_string_array,
)
from citeloom.model import CORE_TABLES, TABLES
from citeloom.model.declare import (
    bigint,
    boolean,
    integer,
    joined_text,
    json_text,
    link,
    ordered_json_text,
    real,
    text,
)
from citeloom.sources.literals import create_local_df
from citeloom.sources.records import (
    LINE_SCHEMA,
    filter_snapshot_files,
    filter_valid_records,
    parse_for_tables,
    parse_lines,
    flatten_records,
)
from tests.support import to_archive_rows, rows_of


def create_lines_df(spark, lines):
    return create_local_df(spark, to_archive_rows({"file": lines}), LINE_SCHEMA)


def flatten(spark, name, *records):
    return flatten_records(
        filter_valid_records(
            parse_for_tables(create_lines_df(spark, records), [TABLES[name]])
        ),
        TABLES[name],
    )


def evaluate(spark, column, values):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), "value string")
        .select(column)
        .collect()
    ]


VALUE_CASES = {
    "int": (
        integer,
        {
            "12": 12,
            "3.7": 3,
            "-2.5": -2,
            '"12"': 12,
            '"-0.9"': 0,
            "1e3": 1000,
            "true": 1,
            "false": 0,
        }
        | {
            "2147483647.9": 2**31 - 1,
            "-2147483648": -(2**31),
            "2.99999999999999999999": 2,
        }
        | dict.fromkeys(
            [
                "2147483648",
                "1e400",
                '"x"',
                '"true"',
                '" 1"',
                '"1\\n"',
                '""',
                "[1]",
                "{}",
                "null",
            ]
        ),
    ),
    "bigint": (
        bigint,
        {
            "9223372036854775807": 2**63 - 1,
            '"9007199254740993"': 2**53 + 1,
            "1e19": None,
        },
    ),
    "float": (
        real,
        {"1.5": 1.5, '"1.5"': 1.5, "2": 2.0}
        | dict.fromkeys(["1e60", '"NaN"', '"Infinity"', "true"]),
    ),
    "boolean": (
        boolean,
        {"true": True, '"true"': True, "1": True, '"0"': False, "false": False}
        | dict.fromkeys(["2", '"TRUE"', '""']),
    ),
    "string": (
        text,
        {
            '" a\\u00e9 "': " aé ",
            "12": "12",
            "1.5": "1.5",
            "true": "true",
            '{"a": [1]}': '{"a":[1]}',
        },
    ),
    "json": (
        json_text,
        {"null": "null", '["\\u00e9", null]': '["é",null]', '"[1]"': '"[1]"', "7": "7"},
    ),
    "ordered json": (
        ordered_json_text,
        {'{"z": 1, "a": 2}': '{"z":1,"a":2}', '"{}"': '"{}"', '"7"': '"7"', "7": "7"},
    ),
    "joined": (
        joined_text,
        {'["a", null, "", 3]': "a; ; 3", "[]": "", "null": "", '"a"': ""},
    ),
    "link": (
        link,
        {
            '"P1"': "P1",
            '{"id": "P1"}': "P1",
            "{}": None,
            '""': "",
            '"{x"': "{x",
            "null": None,
        },
    ),
}


@pytest.mark.parametrize(
    "beside", ["1", '"quoted"'], ids=["in a regular line", "in an irregular line"]
)
@pytest.mark.parametrize("name", VALUE_CASES)
def test_type_coercion(spark, name, beside):
    field_type, expected = VALUE_CASES[name]
    lines = [
        f'{{"id": "x", "value": {value}, "other": {beside}}}' for value in expected
    ]
    parsed = parse_lines(
        create_lines_df(spark, lines), field_type("value") | integer("other")
    )
    assert dict(zip(expected, (row.value for row in parsed.collect()))) == expected


NUMBERS_AS_TEXT = {
    "12": "12",
    "12.0": "12.0",
    "12.50": "12.5",
    "1e3": "1000.0",
    '"12.00"': "12.00",
    "9" * 25: "9" * 25,
}


@pytest.mark.parametrize(
    "beside", ["1", '"quoted"'], ids=["in a regular line", "in an irregular line"]
)
@pytest.mark.parametrize("name", ["int", "float", "boolean", "string"])
def test_type_coercion_of_nested_fields(spark, name, beside):
    field_type, expected = VALUE_CASES[name]
    expected = expected | (NUMBERS_AS_TEXT if name == "string" else {})
    lines = [
        f'{{"id": "x", "outer": {{"value": {value}}}, "other": {beside}}}'
        for value in expected
    ]
    parsed = parse_lines(
        create_lines_df(spark, lines),
        field_type(value="outer.value") | integer("other"),
    )
    assert dict(zip(expected, (row.value for row in parsed.collect()))) == expected


def test_duplicate_json_key_uses_last_value_in_irregular_line(spark):
    parsed = parse_lines(
        create_lines_df(spark, ['{"id": "x", "ids": {"mag": 1, "mag": "2"}}']),
        bigint(mag="ids.mag"),
    )
    assert parsed.first().mag == 2


def test_classifies_lines_by_parse_status(spark):
    expected = {
        "blank": ["", " \t\r", "\v\f"],
        "record": [
            '{"id": "a"}',
            ' {"id": 0} \r',
            '\f{"id": "a"}',
            '{"id": null, "id": "a"}',
            '{"id":"a","error":1}',
        ],
        "no_id": [
            "{}",
            '{"id": null}',
            '{"id": ""}',
            '{"id": "a", "id": ""}',
            '{"ID": "a"}',
            '{"x": {"id": "a"}}',
        ],
        "bad_json": [
            '{"id": "a"',
            '{"id": "a"} x',
            '{"id":"a"}{"id":"b"}',
            '{"id":"a"},{"id":"b"}',
            '{"id":"a"}]}',
        ]
        + [
            '[{"id": "a"}]',
            "null",
            "12",
            '"a"',
            "{'id': 'a'}",
            '{"id": "a", "n": NaN}',
            '{"id": "a",}',
            " ",
        ],
    }
    lines = [line for group in expected.values() for line in group]
    statuses = dict(
        parse_lines(create_lines_df(spark, lines)).select("line", "status").collect()
    )
    assert statuses == {
        line: status for status, group in expected.items() for line in group
    }


def test_malformed_line_detection_matches_python_json_parser(spark):
    record = {
        "id": "W1",
        "title": 'é "quoted"',
        "cited_by_count": -10,
        "unknown": [{"a": [1.5e-7, True, None, "é"]}],
        "abstract_inverted_index": {"a": [0, 10]},
        "ids": {"mag": 1},
        "authorships": [{"author": {"id": "A1"}, "institutions": [{"id": "I1"}]}, None],
    }
    payload = json.dumps(record)
    offsets = range(1, len(payload))
    lines = [payload[:i] for i in offsets] + [payload[i:] for i in offsets]
    lines += [
        payload[start:end]
        for start in offsets
        if payload[start] == "{"
        for end in offsets
        if end > start
    ]
    lines += [
        '{"id":"a"}],"related_works":["W1"',
        '{"id":"a"}],"closed":true} junk',
        '{"id":"a"},"x":{"id":"b"}',
    ]
    lines += [
        '{"id":"a"}},"x":{"y":1',
        '{"id":"a"}},"sealed":{"y":{"id":"b"}',
        '{"id":"a"},"x":null}}',
    ]
    lines += [
        payload[:i] + replacement + payload[i + 1 :]
        for i in offsets
        for replacement in ["", *'"{}[],:0\\\t']
    ]

    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    parsed = parse_for_tables(
        create_lines_df(spark, lines),
        [table for table in CORE_TABLES if table.entity == "works"],
    )
    assert {row.line for row in parsed.filter("status != 'bad_json'").collect()} == set(
        filter(is_json_object, lines)
    )


def test_very_long_string_is_not_truncated(spark):
    lines = create_lines_df(spark, [{"id": "a", "title": "x" * 21_000_000}])
    assert (
        parse_lines(lines, text("title")).selectExpr("length(title)").first()[0]
        == 21_000_000
    )


@pytest.mark.parametrize(
    "word", ["x" * 60_000, 'é"\\😀' * 15_000], ids=["plain", "escaped"]
)
def test_parses_record_and_abstract_with_very_long_json_key(spark, word):
    index = {"first": [0], word: [1, 3], "": [], "last": [2]}
    records = [
        {"id": "W1", "abstract_inverted_index": index, "cited_by_count": count, word: 1}
        for count in (1, "1")
    ]
    works = (
        flatten(spark, "works", *records)
        .withColumn("abstract", abstract("abstract_inverted_index"))
        .collect()
    )
    assert [
        (json.loads(work.abstract_inverted_index), work.abstract, work.cited_by_count)
        for work in works
    ] == [(index, f"first {word} last {word}", 1)] * 2


def test_parses_records_with_deep_nesting_or_long_numbers(spark):
    lines = [
        f'{{"id": "a", "unknown": {value}}}'
        for value in ("[" * 2_000 + "]" * 2_000, "9" * 2_000)
    ]
    assert (
        rows_of(parse_lines(create_lines_df(spark, lines)), "status")
        == [("record",)] * 2
    )


def test_snapshot_file_paths_require_four_segments(spark):
    valid = "data/works/any folder/1.gz"
    invalid = [
        "data/works/1.gz",
        "data/works/a/b/1.gz",
        "data/funders/a/1.gz",
        "data/Works/a/1.gz",
        f"{valid}\n",
    ]
    paths = create_local_df(
        spark, zip([valid, f"x/{valid}", f"{valid}.part", *invalid]), "path string"
    )
    assert rows_of(filter_snapshot_files(paths)) == [("works", valid)]


def test_only_non_empty_objects_produce_rows(spark):
    objects = {
        "null": None,
        "empty": {},
        "list": [1],
        "unknown": {"zzz": 1},
        "null-valued": {"mag": None},
    }
    df = flatten(
        spark,
        "authors_ids",
        {"id": "absent"},
        *({"id": name, "ids": ids} for name, ids in objects.items()),
    )
    assert rows_of(df, "author_id") == [("null-valued",), ("unknown",)]


def test_duplicate_json_key_uses_last_value(spark):
    line = '{"id": "a", "ids": {"doi": "gone"}, "ids": {"pmid": "old", "pmid": "new"}}'
    assert rows_of(flatten(spark, "works_ids", line), "doi", "pmid") == [(None, "new")]


def test_canonical_id_key_is_configurable(spark, configure):
    configure(settings.OWN_ID_KEY.key, "house")
    df = flatten(
        spark,
        "publishers_ids",
        {"id": "a", "ids": {"house": "P1", "canonical": "other"}},
    )
    assert rows_of(df, "canonical") == [("P1",)]


def test_author_without_institutions_produces_one_row(spark):
    authorships = [
        {
            "author": {"id": "two"},
            "institutions": [{"id": "I1"}, {"id": ""}, None, {"id": "I2"}],
        },
        {"author": {"id": "none"}},
        {"author": {"id": "nulls"}, "institutions": [{"id": None}]},
        {"author": {"id": ""}, "institutions": [{"id": "I1"}]},
        None,
    ]
    df = flatten(spark, "works_authorships", {"id": "w", "authorships": authorships})
    expected = [("none", None), ("nulls", None), ("two", "I1"), ("two", "I2")]
    assert rows_of(df, "author_id", "institution_id") == expected


def test_malformed_element_does_not_drop_array(spark):
    df = flatten(
        spark,
        "authors_counts_by_year",
        {"id": "a", "counts_by_year": [{"year": 2020}, None, 5, {}]},
    )
    assert rows_of(df, "year") == [(None,), (None,), (2020,)]


def test_falls_back_to_misspelt_field_only_when_array_is_null_or_empty(spark):
    cases = {
        "both": [{"id": "right"}],
        "empty": [],
        "null": None,
        "null element": [None],
    }
    records = [
        {
            "id": name,
            "associated_institutions": value,
            "associated_insitutions": [{"id": "misspelt"}],
        }
        for name, value in cases.items()
    ]
    df = flatten(spark, "institutions_associated_institutions", *records).drop(
        "relationship"
    )
    assert rows_of(df) == [
        ("both", "right"),
        ("empty", "misspelt"),
        ("null", "misspelt"),
    ]


def test_tables_match_expected_counts_and_declared_schemas(spark):
    assert (len(CORE_TABLES), sum(len(table.columns) for table in CORE_TABLES)) == (
        33,
        216,
    )
    for table in TABLES.values():
        assert (
            ", ".join(map(" ".join, flatten(spark, table.name).dtypes)) == table.schema
        )


_JSON_SCALAR_STRATEGY = st.sampled_from(
    [None, True, False, 0, 1, 7, 2**31, -2.5, "", "1", "true", "3.7", "é", "[]", "{}"]
)
_JSON_KEY_STRATEGY = st.sampled_from(["year", "other"])
_JSON_VALUE_STRATEGY = st.recursive(
    _JSON_SCALAR_STRATEGY,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_JSON_KEY_STRATEGY, children),
    max_leaves=6,
)


@examples(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        _JSON_VALUE_STRATEGY | st.lists(_JSON_VALUE_STRATEGY), min_size=25, max_size=25
    )
)
def test_arbitrary_json_in_array_field_matches_python_reference(spark, values):
    def coerce_to_int(value):
        if isinstance(value, str):
            value = Decimal(value) if re.fullmatch(r"-?\d+(\.\d+)?", value) else None
        return (
            int(value)
            if isinstance(value, int | float | Decimal) and -(2**31) <= value < 2**31
            else None
        )

    expected = [
        (
            str(index),
            coerce_to_int(element.get("year")) if isinstance(element, dict) else None,
        )
        for index, value in enumerate(values)
        for element in (value if isinstance(value, list) else [])
        if element is not None
    ]
    records = [
        {"id": str(index), "counts_by_year": value}
        for index, value in enumerate(values)
    ]
    assert (
        flatten(spark, "authors_counts_by_year", *records)
        .select("author_id", "year")
        .collect()
        == expected
    )


def test_reconstructs_abstract_from_inverted_index(spark):
    expected = {
        '{"the": [0, 2], "cat": [1]}': "the cat the",
        '{"b": [5, 5], "a": [5], "\\u00e9 x": [10], "first": [-1], "never": []}': "first a b b é x",
        "{}": "",
    } | dict.fromkeys(
        [
            None,
            "null",
            "[]",
            '{"a": [1.0]}',
            '{"a": [null]}',
            '{"a": null}',
            '{"a": 1}',
            '{"a": [1]} x',
        ]
    )
    assert evaluate(spark, abstract("value"), expected) == list(expected.values())


def test_parses_dates_and_arrays_and_normalizes_identifiers(spark):
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024",
        "2024-2-9",
        "2024-02-09 ",
        "0000-01-01",
    ]
    assert (
        evaluate(spark, parse_iso_date(col("value")), dates)
        == [date(2024, 2, 29)] + [None] * 5
    )
    assert (
        evaluate(
            spark, parse_string_array("value"), ['["a", null]', "null", "{}", '["a"']
        )
        == [["a", None]] + [None] * 3
    )
    dois = [
        "HTTPS://D.EXAMPLE/10/AÉ",
        "https://d.example/https://d.example/x",
        "https://d.example/",
        " 10/a",
    ]
    keys = evaluate(
        spark, normalize_identifier(col("value"), "https://d.example/"), dois
    )
    assert keys == ["10/aÉ", "https://d.example/x", None, " 10/a"]
