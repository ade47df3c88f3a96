"""Test the operators under cluster conditions: lost shuffle output and executors without the package installed."""

from __future__ import annotations

import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer

from citeloom.llm import queries
from citeloom.llm.__main__ import QUERIES, main
from tests.support import rows_of, sample_folder
from tests.test_lost_executors import losing_shuffle_output

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys, pyspark.core.broadcast
sys.modules["citeloom"], pyspark.core.broadcast._from_id = None, str
while sys.stdin.buffer.peek():
    pickle.load(sys.stdin.buffer)
"""


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.near_duplicate_components, queries.source_mix],
)
def test_recomputing_lost_shuffle_output_is_deterministic(spark, as_if_large, query):
    expected = rows_of(query(spark, sample_folder("sf0.001")))
    with losing_shuffle_output(spark):
        assert rows_of(query(spark, sample_folder("sf0.001"))) == expected


def test_tasks_unpickle_without_package_installed(spark, tmp_path, monkeypatch):
    original_dumps = CloudPickleSerializer.dumps
    tasks_path = tmp_path / "tasks"

    def pickle_and_record(serializer, command):
        with tasks_path.open("ab") as file:
            file.write(pickled := original_dumps(serializer, command))
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", pickle_and_record)
    for query in QUERIES.values():
        query(spark, sample_folder("sf0.001"))
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=tasks_path.read_bytes(),
        check=True,
    )


def test_cli_writes_all_result_rows(spark, tmp_path):
    main(["page_texts", sample_folder("sf0.001"), str(tmp_path / "texts")])
    assert len(pq.read_table(tmp_path / "texts")) == len(
        pq.read_table(f"{sample_folder('sf0.001')}/pages.parquet")
    )
