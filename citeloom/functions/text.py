"""Expressions over stored text columns: abstracts, dates and identifiers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    lit,
    nullif,
    regexp_replace,
    translate,
    when,
)

from citeloom.functions.json_values import (
    let,
    parse_strict_json,
    restore_map_entries,
    split_long_keys,
)


def abstract_words(index_column: str) -> Column:
    """Return the words of an inverted index (word to positions), sorted by position and then by word.

    The result is null unless the index is a JSON object whose values are all integer arrays.
    """
    word_positions = "transform(words, entry -> transform(entry.value, place -> (place, entry.key AS word)))"
    return _parse_inverted_index(
        index_column, f"sort_array(flatten({word_positions})).word"
    )


def abstract_vocabulary(index_column: str) -> Column:
    """Return the distinct words of :func:`abstract_words`, without the cost of sorting."""
    return _parse_inverted_index(
        index_column, "filter(words, entry -> size(entry.value) > 0).key"
    )


def _parse_inverted_index(index_column: str, result_expr: str) -> Column:
    parsed = parse_strict_json(
        split_long_keys(index_column), "map<string,array<bigint>>"
    )
    entries = let("by_word", parsed, restore_map_entries("by_word"))
    has_valid_positions = "forall(flatten(words.value), place -> place IS NOT NULL)"
    return expr(
        let("words", entries, f"if({has_valid_positions}, {result_expr}, NULL)")
    )


def abstract(index_column: str) -> Column:
    """Reconstruct the abstract text from its inverted index."""
    return array_join(abstract_words(index_column), " ")


def parse_string_array(json_column: str) -> Column:
    """Parse a JSON column as a string array, preserving null elements; null if it is not a JSON array."""
    return expr(parse_strict_json(json_column, "array<string>"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null for other formats or invalid dates."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def ensure_prefix(identifier: Column, prefix: str) -> Column:
    """Prepend ``prefix`` to an id if it is missing, returning null for an empty id."""
    return when(identifier.startswith(prefix), identifier).when(
        identifier != "", concat(lit(prefix), identifier)
    )


def normalize_identifier(identifier: Column, prefix: str) -> Column:
    """Normalize a DOI or PMID for comparison: lowercase ASCII and strip the prefix; null if the result is empty."""
    lowercased = translate(identifier, ascii_uppercase, ascii_lowercase)
    return nullif(regexp_replace(lowercased, rf"\A\Q{prefix.lower()}\E", ""), lit(""))
