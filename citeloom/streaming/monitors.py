"""Streaming queries that maintain aggregates and emit alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, substring
from pyspark.sql.streaming import StreamingQuery

from citeloom.functions.text import parse_iso_date
from citeloom.model import TABLES
from citeloom.model.declare import integer, text
from citeloom.operators.joins import rows_matching, skew_join
from citeloom.operators.sizing import materialize_for_reuse
from citeloom.plans.merge import replace_rows
from citeloom.session import run_concurrently
from citeloom.sources.files import ManagedFolder
from citeloom.sources.records import (
    SOURCE_POSITION_COLUMNS,
    filter_snapshot_files,
    filter_valid_records,
    parse_for_tables,
    parse_lines,
    flatten_records,
)
from citeloom.sources.scratch import save
from citeloom.sources.warehouse import Draft
from citeloom.streaming.inbox import publish_batches
from citeloom.streaming.tables import filter_newer_records

CITATION_ALERTS_TABLE = "citation_alerts"
ACCESS_COUNTS_TABLE = "open_access_counts"
ACCESS_STATE_TABLE = "open_access_state"
DAILY_UPDATES_TABLE = "daily_updates"


def alert_on_citations(
    lines: DataFrame,
    watched: DataFrame,
    known: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row to ``citation_alerts`` for each new citation of a work in ``watched``, a single column of ids.

    ``known`` (work_id, referenced_work_id) holds existing citations that should not trigger an alert. Alerts are
    never duplicated or retracted.
    """
    references = TABLES["works_referenced_works"]
    watched = materialize_for_reuse(watched.toDF("watched_work_id").distinct())
    alert_keys = ["watched_work_id", "citing_work_id"]

    def to_alerts(citations_df: DataFrame) -> DataFrame:
        return citations_df.select("referenced_work_id", "work_id").toDF(*alert_keys)

    baseline_df = materialize_for_reuse(
        to_alerts(rows_matching(known, "referenced_work_id", watched)).distinct()
    )

    def process_batch(
        batch_df: DataFrame, draft: Draft, scratch_dir: ManagedFolder
    ) -> None:
        citations_df = materialize_for_reuse(
            to_alerts(
                flatten_records(
                    filter_valid_records(parse_for_tables(batch_df, [references])),
                    references,
                )
            ),
            scratch_dir,
        )
        candidates_df = save(
            skew_join(
                citations_df, watched, "watched_work_id", how="left_semi"
            ).distinct(),
            scratch_dir,
        )
        seen_df = (
            baseline_df.union(draft.warehouse.read(CITATION_ALERTS_TABLE))
            if CITATION_ALERTS_TABLE in draft.warehouse
            else baseline_df
        )
        # The nested semi join lets Spark broadcast a small batch instead of shuffling all previously seen pairs.
        draft.append(
            CITATION_ALERTS_TABLE,
            candidates_df.join(
                seen_df.join(candidates_df, alert_keys, "left_semi"),
                alert_keys,
                "left_anti",
            ),
        )

    return publish_batches(
        filter_snapshot_files(lines, ["works"]),
        output,
        CITATION_ALERTS_TABLE,
        process_batch,
        every,
    )


def count_open_access(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``open_access_counts``: work and citation counts by year and status, using each work's latest record.

    Counts are updated incrementally: a newer record retracts the stored record's contribution and adds its own.
    """
    fields = integer("publication_year", "cited_by_count") | text(
        oa_status="open_access.oa_status"
    )

    def to_deltas(works_df: DataFrame, sign: int) -> DataFrame:
        citations_expr = f"{sign}L * coalesce(cited_by_count, 0) AS citations"
        return works_df.selectExpr(
            "publication_year", "oa_status", f"{sign}L AS work_count", citations_expr
        )

    def process_batch(
        batch_df: DataFrame, draft: Draft, scratch_dir: ManagedFolder
    ) -> None:
        records = filter_valid_records(parse_lines(batch_df, fields)).select(
            "id", *fields, *SOURCE_POSITION_COLUMNS
        )
        updates_df = filter_newer_records(
            records, draft, ACCESS_STATE_TABLE, scratch_dir
        )
        deltas_df = to_deltas(updates_df, 1).union(
            to_deltas(updates_df.dropna(subset="replaced").select("replaced.*"), -1)
        )
        if ACCESS_COUNTS_TABLE in draft.warehouse:
            deltas_df = deltas_df.union(draft.warehouse.read(ACCESS_COUNTS_TABLE))
        counts_df = deltas_df.groupBy("publication_year", "oa_status").agg(
            F.sum("work_count").alias("work_count"),
            F.sum("citations").alias("citations"),
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(
                    draft.write, ACCESS_COUNTS_TABLE, counts_df.filter("work_count > 0")
                ),
                partial(
                    replace_rows,
                    draft,
                    ACCESS_STATE_TABLE,
                    updates_df.select("id"),
                    updates_df.drop("replaced"),
                ),
            ],
        )

    return publish_batches(
        filter_snapshot_files(lines, ["works"]),
        output,
        ACCESS_COUNTS_TABLE,
        process_batch,
        every,
    )


def count_daily_updates(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``daily_updates``: record and distinct id counts per entity and event-time day (``updated_date``).

    Late records are never dropped, so there is no watermark and each day's ids stay in Spark's state store; use
    the RocksDB provider for a large snapshot. The counts themselves take one row per entity and day.
    The number of state partitions is fixed on the first start and defaults to the session's shuffle partitions.
    """
    records = filter_valid_records(
        parse_lines(filter_snapshot_files(lines), text("updated_date"))
    )
    updates_df = records.select(
        "entity",
        parse_iso_date(substring("updated_date", 1, 10)).alias("update_day"),
        "id",
    )
    counts_df = (
        updates_df.withColumn("is_new_id", lit(False))
        .union(updates_df.dropDuplicates().withColumn("is_new_id", lit(True)))
        .groupBy("entity", "update_day")
        .agg(
            expr("count_if(NOT is_new_id) AS records"),
            expr("count_if(is_new_id) AS distinct_ids"),
        )
    )

    def process_batch(
        batch_df: DataFrame, draft: Draft, scratch_dir: ManagedFolder
    ) -> None:
        draft.write(DAILY_UPDATES_TABLE, batch_df)

    # A streaming query copies the session config when it starts, so the override can be restored afterwards.
    conf = lines.sparkSession.conf
    key = "spark.sql.shuffle.partitions"
    original_partitions = conf.get(key)
    conf.set(key, state_partitions or original_partitions)
    try:
        return publish_batches(
            counts_df,
            output,
            DAILY_UPDATES_TABLE,
            process_batch,
            every,
            mode="complete",
        )
    finally:
        conf.set(key, original_partitions)
