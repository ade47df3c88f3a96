"""Streaming appends and upserts that keep the flat tables up to date."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from citeloom.model import TABLES, table_named
from citeloom.operators.joins import skew_join
from citeloom.operators.sizing import coalesce_small_input, materialize_for_reuse
from citeloom.operators.versions import LATEST, deduplicate_by_key
from citeloom.plans.ledger import QUARANTINE, ledger_table_name
from citeloom.plans.merge import replace_rows
from citeloom.plans.staging import EntityStaging
from citeloom.session import run_concurrently
from citeloom.sources.files import ManagedFolder
from citeloom.sources.records import (
    SOURCE_POSITION_COLUMNS,
    filter_snapshot_files,
    filter_valid_records,
    parse_lines,
    flatten_records,
)
from citeloom.sources.scratch import save
from citeloom.sources.versions import MERGED, source_metadata_key
from citeloom.sources.warehouse import Draft, Warehouse
from citeloom.streaming.inbox import publish_batches

APPENDED_TABLES = ("works", "works_authorships", "works_referenced_works")


def append_works(
    lines: DataFrame,
    output: str,
    tables: Sequence[str] = APPENDED_TABLES,
    every: str | None = None,
) -> StreamingQuery:
    """Append every incoming works record to ``tables``, and rejected lines to the quarantine table."""
    targets = [table_named(name) for name in tables]
    if {table.entity for table in targets} != {"works"}:
        raise ValueError("only tables of works can be appended to")

    def process_batch(
        batch_df: DataFrame, draft: Draft, scratch_dir: ManagedFolder
    ) -> None:
        staging = EntityStaging(batch_df, targets, scratch_dir)
        outputs = {
            table.name: flatten_records(staging.records(), table) for table in targets
        }
        outputs[ledger_table_name(QUARANTINE, "works")] = staging.rejected()
        append_jobs = [
            partial(draft.append, name, coalesce_small_input(df))
            for name, df in outputs.items()
        ]
        run_concurrently(batch_df.sparkSession, append_jobs)
        draft.notes[source_metadata_key("works")] = MERGED

    return publish_batches(
        filter_snapshot_files(lines, ["works"]),
        output,
        "append_works",
        process_batch,
        every,
    )


def count_appended_rows_per_work(warehouse: Warehouse) -> DataFrame:
    """Count rows per work in the three :func:`append_works` tables, for reconciliation against the input."""
    columns = dict(
        zip(APPENDED_TABLES, ("work_rows", "authorship_rows", "reference_rows"))
    )
    dfs = [
        warehouse.read(name).selectExpr(
            f"{TABLES[name].key} AS work_id", f"'{name}' AS name"
        )
        for name in columns
    ]
    count_exprs = [
        count_if(col("name") == name).alias(column) for name, column in columns.items()
    ]
    return reduce(DataFrame.union, dfs).groupBy("work_id").agg(*count_exprs)


def upsert_authors(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each id into ``authors``, regardless of arrival order.

    Each row also stores its source path and line_no, which are used to detect stale, late-arriving records.
    """
    authors = TABLES["authors"]

    def process_batch(
        batch_df: DataFrame, draft: Draft, scratch_dir: ManagedFolder
    ) -> None:
        records = filter_valid_records(parse_lines(batch_df, authors.fields)).select(
            *authors.columns, *SOURCE_POSITION_COLUMNS
        )
        updates_df = filter_newer_records(
            records, draft, authors.name, scratch_dir
        ).drop("replaced")
        replace_rows(draft, authors.name, updates_df.select("id"), updates_df)
        draft.notes[source_metadata_key("authors")] = MERGED

    return publish_batches(
        filter_snapshot_files(lines, ["authors"]),
        output,
        "upsert_authors",
        process_batch,
        every,
    )


def filter_newer_records(
    records: DataFrame, draft: Draft, table: str, scratch_dir: ManagedFolder
) -> DataFrame:
    """Return the batch's latest record per id if it is new or newer than the stored row, attached as ``replaced``."""
    latest_df = save(
        deduplicate_by_key(records, ["id"], SOURCE_POSITION_COLUMNS, LATEST),
        scratch_dir,
    )
    stored_df = (
        draft.warehouse.read(table, latest_df.schema)
        if table in draft.warehouse
        else latest_df.limit(0)
    )
    # Filter to the batch's ids first to avoid shuffling the rest of the stored table.
    matched_df = deduplicate_by_key(
        skew_join(stored_df, latest_df.select("id"), "id", how="left_semi"),
        ["id"],
        SOURCE_POSITION_COLUMNS,
        LATEST,
    )
    joined_df = latest_df.join(
        matched_df.select("id", struct("*").alias("replaced")), "id", "left"
    )
    return materialize_for_reuse(
        joined_df.filter(
            "replaced IS NULL OR (path, line_no) > (replaced.path, replaced.line_no)"
        ),
        scratch_dir,
    )
