"""Helpers for building test documents. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from citeloom.sources.literals import create_local_df
from tests.support import sample_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  padded\twith \r\n  white space ",
    "ÄRGER Ärger ärger İ ß ſ 漢字 😀😀 no break line\x85next\x1cfile",
    "nul\x00 nul \x00 \x00\x00",
    "x" * 5_000 + " " + "x" * 4_999 + "y",
    "a " * 300,
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase_words(text: str | None) -> list[str]:
    return tokenize_words((text or "").encode().lower().decode())


def generate_text(seed: int, num_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"e{rng.randrange(5)}"
        ] * rng.randrange(2)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema_suffix: str = ""
) -> DataFrame:
    """Create a DataFrame of (doc_id, text, ...) rows with multiple partitions."""
    return create_local_df(
        spark, rows, f"doc_id long, text string{schema_suffix}"
    ).repartition(3)


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(
        f"{sample_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
