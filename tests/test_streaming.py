"""Test streaming restarts, crash recovery and late data. All records and the malformed line are synthetic."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import count
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from citeloom.sources.literals import create_local_df
from citeloom.sources.mirror import Mirror
from citeloom.sources.records import LINE_SCHEMA
from citeloom.sources.warehouse import Warehouse
from citeloom.streaming import monitors, tables
from citeloom.streaming.inbox import read_inbox, stream_mirror_to_inbox
from tests.support import (
    to_archive_rows,
    fail_after_write,
    rows_of,
    snapshot_path,
    write_snapshot,
)


class StreamHarness:
    """Run streaming queries from an inbox to a warehouse, one input file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = str(folder / "inbox")
        self.output = str(folder / "tables")
        self._numbers = count()

    def deliver(self, entity, day, *records):
        lines = create_local_df(
            self.spark,
            to_archive_rows({snapshot_path(entity, day): records}),
            LINE_SCHEMA,
        )
        lines.coalesce(1).write.parquet(f"{self.inbox}/{next(self._numbers)}")

    def drain(self, start_query):
        start_query(
            read_inbox(self.spark, self.inbox, files_per_batch=1), output=self.output
        ).awaitTermination()

    def crash_after_publishing(self, start_query):
        """Publish the next micro-batch, then fail the query before Spark commits the batch to its checkpoint."""
        original_publish = Warehouse._publish

        def publish_and_crash(*args):
            original_publish(*args)
            raise InterruptedError

        with mock.patch.object(Warehouse, "_publish", publish_and_crash), pytest.raises(
            StreamingQueryException
        ):
            self.drain(start_query)

    def rows(self, table, *columns):
        return rows_of(Warehouse(self.spark, self.output).read(table), *columns)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_works_are_appended_exactly_once_despite_crash_before_or_after_publish(feed):
    record = {
        "id": "W1",
        "authorships": [{"author": {"id": "A1"}}],
        "referenced_works": ["W2"],
    }
    feed.deliver("works", 1, record, "{broken")
    with fail_after_write("works_authorships"), pytest.raises(StreamingQueryException):
        feed.drain(tables.append_works)
    feed.crash_after_publishing(tables.append_works)
    feed.deliver("authors", 1, {"id": "A1"})
    feed.deliver("works", 2, record)
    feed.drain(tables.append_works)

    assert feed.rows("works", "id") == [("W1",)] * 2
    assert feed.rows("works_authorships", "author_id") == [("A1",)] * 2
    assert feed.rows("works_referenced_works") == [("W1", "W2")] * 2
    assert feed.rows("quarantine_works", "line_no", "line") == [(2, "{broken")]


def test_late_author_record_does_not_overwrite_newer_version(feed, either_size):
    feed.deliver(
        "authors",
        2,
        {"id": "A1", "display_name": "second"},
        {"id": "A2", "display_name": "second"},
    )
    feed.drain(tables.upsert_authors)
    feed.deliver("authors", 3, {"id": "A2", "display_name": "third"}, {"id": "A2"})
    feed.deliver(
        "authors",
        1,
        {"id": "A1", "display_name": "first"},
        {"id": "A3", "display_name": "first"},
    )
    feed.drain(tables.upsert_authors)
    assert feed.rows("authors", "id", "display_name") == [
        ("A1", "second"),
        ("A2", None),
        ("A3", "first"),
    ]


def test_alerts_fire_once_and_only_for_new_citations(spark, feed):
    start_query = partial(
        monitors.alert_on_citations,
        watched=create_local_df(spark, [("X",), ("X",)], "id string"),
        known=create_local_df(
            spark, [("W1", "X")], "work_id string, referenced_work_id string"
        ),
    )
    feed.deliver(
        "works",
        1,
        {"id": "W1", "referenced_works": ["X"]},
        {"id": "W2", "referenced_works": ["X", "X", "Y"]},
    )
    feed.crash_after_publishing(start_query)
    feed.deliver(
        "works",
        2,
        {"id": "W2", "referenced_works": ["X"]},
        {"id": "X", "referenced_works": ["X"]},
    )
    feed.deliver("works", 3, {"id": "W2"})
    feed.drain(start_query)
    assert feed.rows(monitors.CITATION_ALERTS_TABLE) == [("X", "W2"), ("X", "X")]


def test_open_access_counts_reflect_latest_record_per_work(feed):
    def make_work(work_id, status, citations):
        return {
            "id": work_id,
            "publication_year": 2020,
            "open_access": {"oa_status": status},
            "cited_by_count": citations,
        }

    feed.deliver("works", 2, make_work("W1", "closed", 5), {"id": "W2"})
    feed.crash_after_publishing(monitors.count_open_access)
    assert feed.rows(monitors.ACCESS_COUNTS_TABLE) == [
        (None, None, 1, 0),
        (2020, "closed", 1, 5),
    ]
    feed.deliver("works", 3, make_work("W1", "gold", 7), make_work("W2", "gold", None))
    feed.deliver("works", 1, make_work("W1", "green", 1))
    feed.drain(monitors.count_open_access)
    assert feed.rows(monitors.ACCESS_COUNTS_TABLE) == [(2020, "gold", 2, 7)]


def test_daily_counts_preserve_state_across_batch_replay(feed):
    feed.deliver(
        "works",
        1,
        {"id": "W1", "updated_date": "2025-01-05T23:59:59-08:00"},
        {"id": "W2"},
    )
    feed.crash_after_publishing(monitors.count_daily_updates)
    feed.deliver(
        "works",
        2,
        {"id": "W1", "updated_date": "2025-01-05"},
        {"id": "W3", "updated_date": "2025-02-30"},
    )
    feed.deliver("authors", 3, {"id": "W1", "updated_date": "1999-01-01"})
    feed.drain(monitors.count_daily_updates)
    assert feed.rows(monitors.DAILY_UPDATES_TABLE) == [
        ("authors", date(1999, 1, 1), 1, 1),
        ("works", None, 2, 2),
        ("works", date(2025, 1, 5), 2, 1),
    ]


def test_new_mirror_files_are_ingested_once_with_line_numbers(spark, feed, tmp_path):
    for day, records in ((2, ["", {"id": "A1"}]), (1, [{"id": "A1"}, {"id": "A2"}])):
        root = write_snapshot(
            tmp_path / "snapshot",
            {snapshot_path("authors", day): records, "data/x/y/z.gz": ["{}"]},
        )
        stream_mirror_to_inbox(Mirror(spark, root), feed.inbox).awaitTermination()
    feed.drain(tables.upsert_authors)

    assert spark.read.parquet(f"{feed.inbox}/delivery-*").count() == 4
    expected = [
        ("A1", snapshot_path("authors", 2), 2),
        ("A2", snapshot_path("authors", 1), 2),
    ]
    assert feed.rows("authors", "id", "path", "line_no") == expected


def test_files_spark_treats_as_hidden_are_ingested_once(spark, feed, tmp_path):
    files = {
        f"data/authors/{name}": [{"id": name}]
        for name in ("a/0.gz", "a/_1.gz", "a/.2.gz", "_late/0.gz")
    }
    for _ in range(2):
        stream_mirror_to_inbox(
            Mirror(spark, write_snapshot(tmp_path / "snapshot", files)), feed.inbox
        ).awaitTermination()
    assert rows_of(spark.read.parquet(f"{feed.inbox}/delivery-*"), "path") == sorted(
        zip(files)
    )


def test_daily_counts_keep_no_state_per_line(spark, feed):
    feed.deliver("works", 1, *[{"id": "W1", "updated_date": "2025-01-05"}] * 50)
    query = monitors.count_daily_updates(read_inbox(spark, feed.inbox), feed.output)
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1, 1]


def test_stream_fails_to_start_without_checkpoint_for_published_batches(spark, feed):
    feed.deliver("works", 1, {"id": "W1"})
    with Warehouse(spark, feed.output).draft() as draft:
        draft.notes["stream_append_works"] = 7
    with pytest.raises(FileNotFoundError):
        feed.drain(tables.append_works)
