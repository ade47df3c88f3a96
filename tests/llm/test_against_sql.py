"""Check the text queries against their reference SQL in DuckDB, on sample data and synthetic edge cases."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citeloom.llm import queries, queries_sql
from tests.support import rows_of, sample_folder

SQL_PARITY_CASES = [
    (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
    (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL),
    (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES_SQL),
    (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
    (queries.quality_verdicts, queries_sql.QUALITY_MEASURES_SQL),
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return sample_folder("sf0.01")
    passage = "\n".join(f"Line {number} é😀 #{number}" for number in range(20))
    texts = [
        None,
        "",
        " \t\n\n",
        "One",
        "one",
        "É",
        "é",
        "a b c",
        "la " * 30,
        "x\n" * 7,
        passage,
        passage,
    ]
    texts += [
        f"{passage} more",
        passage.upper(),
        passage.replace("\n", " \r\n\n"),
        f"first\n{passage[:90]}\nlast",
    ]
    vectors = [
        [0.5, -0.001],
        [0.5, -0.001],
        None,
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 1.0],
        [0.0, 0.0],
    ]
    vectors += [[number / 3, -1.0] for number in range(-3, 4)]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "labels": {"doc_id": [8, 10], "quality": [0, 1]},
        "embeddings": {"vec_id": range(0, 25 * len(vectors), 25), "embedding": vectors},
    }
    path = tmp_path_factory.mktemp("texts")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("query", "sql"),
    SQL_PARITY_CASES,
    ids=[query.__name__ for query, _ in SQL_PARITY_CASES],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(f"FROM ({sql}) ORDER BY ALL")
        assert rows_of(query(spark, folder), *expected.columns) == expected.fetchall()
