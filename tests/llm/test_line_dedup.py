from __future__ import annotations

import random

import pytest

from citeloom.llm.line_dedup import remove_repeated_lines
from citeloom.llm.queries import deduplicated_lines
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sort_rows, read_sample_rows
from tests.support import rows_of, sample_folder

COLUMNS = ("doc_id", "n_lines", "n_removed_lines", "text")


def reference_line_dedup(rows, window_size):
    seen_windows = set()
    for doc_id, text in sort_rows(rows):
        lines = [] if text is None else text.split("\n")
        non_blank_lines = [
            (line_number, stripped)
            for line_number, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        removed_line_numbers = set()
        for i in range(len(non_blank_lines) - window_size + 1):
            line_numbers, window_lines = zip(*non_blank_lines[i : i + window_size])
            if window_lines in seen_windows:
                removed_line_numbers.update(
                    range(line_numbers[0], line_numbers[-1] + 1)
                )
            seen_windows.add(window_lines)
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_line_numbers
        )
        yield doc_id, len(lines), len(removed_line_numbers), (
            None if text is None else deduped_text
        )


@pytest.mark.parametrize("window", [1, 3])
def test_matches_sequential_reference(spark, either_size, window):
    rng = random.Random(0)
    lines = ["a", "b", " b\r", "ab", "c", "d é", "e", "", "  "]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(120)
    ]
    rows = [(i * 31 % 199, text) for i, text in enumerate(texts)]
    result_df = remove_repeated_lines(documents(spark, rows), window)
    assert rows_of(result_df, *COLUMNS) == list(reference_line_dedup(rows, window))


def test_merges_overlapping_windows_and_keeps_first_occurrences(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\n\na\nb\n\nc\nd\n\ny\na\nb"),
        (None, "a\nb\nc"),
    ]
    assert rows_of(remove_repeated_lines(documents(spark, rows)), "doc_id", "text") == [
        (None, "a\nb\nc"),
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\n\n\ny\na\nb"),
    ]


def test_deduplicated_lines_on_sample_data(spark):
    expected = reference_line_dedup(read_sample_rows("documents", "doc_id", "text"), 3)
    assert rows_of(deduplicated_lines(spark, sample_folder("sf0.01"))) == list(expected)
