"""Test that results remain correct when shuffle output from completed tasks is lost mid-job."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from citeloom.analytics import citations, citations_sql, impact, impact_sql
from citeloom.runs import sorting, sorting_sql, updates, updates_sql
from tests.support import assert_matches_sql, sample_folder


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output whenever a job starts."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def drop_shuffle_output():
        while not stop_event.wait(0.001):
            if new_jobs := set(tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in affected_jobs
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage had to be repeated"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (citations.cocitation_pairs, citations_sql.COCITATION_PAIRS_SQL),
        (impact.author_h_index, impact_sql.AUTHOR_H_INDEX_SQL),
        (sorting.sort_references_by_cited, sorting_sql.SORT_REFERENCES_BY_CITED_SQL),
        (updates.upsert_work_children, updates_sql.UPSERT_WORK_CHILDREN_SQL),
    ],
    ids=["numeric codes", "split keys", "stored order", "merge"],
)
def test_recomputing_lost_shuffle_output_gives_same_result(
    spark, as_if_large, query, sql
):
    folder = sample_folder("sf0.01")
    with losing_shuffle_output(spark):
        assert_matches_sql(query(spark, folder), sql, folder)
