"""Merge newer records into existing tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from citeloom.model import ENTITIES, TABLES, Table, table_named
from citeloom.operators.joins import skew_join
from citeloom.operators.sizing import (
    coalesce_small_input,
    is_small_input,
    repartition_small_input,
)
from citeloom.operators.versions import LATEST
from citeloom.plans.convert import DELTA_METADATA_KEY
from citeloom.plans.layout import TableLayout
from citeloom.plans.ledger import ORIGINS, QUARANTINE, ledger_table_name
from citeloom.plans.staging import EntityStaging
from citeloom.session import run_concurrently
from citeloom.sources.corpus import deduplicate_by_precedence
from citeloom.sources.files import ManagedFolder
from citeloom.sources.records import (
    SOURCE_POSITION_COLUMNS,
    filter_snapshot_files,
    flatten_records,
)
from citeloom.sources.scratch import save, save_with_count, scratch_folder
from citeloom.sources.versions import MERGED, source_metadata_key, versions_table_name
from citeloom.sources.warehouse import Draft, Warehouse

# Compaction threshold: every update adds a part that each read has to scan.
MAX_PARTS = 32


def replace_rows(draft: Draft, table: str, keys: DataFrame, rows: DataFrame) -> None:
    """Delete the existing rows that match ``keys`` on all of its columns, and insert ``rows``.

    Only the new rows and the keys are written, so the cost scales with the change rather than the table; the next
    sort compacts them. A table is fully rewritten if it is pinned, is small, or has reached :data:`MAX_PARTS`.
    """
    if table not in draft.warehouse:
        draft.write(table, coalesce_small_input(rows))
        return
    existing_df = draft.warehouse.read(table)
    if (
        table in draft.pinned
        or is_small_input(existing_df)
        or len(draft.warehouse.paths(table)) >= MAX_PARTS
    ):
        retained_df = skew_join(
            existing_df, keys, *keys.columns, how="left_anti"
        ).select(*existing_df.columns)
        draft.write(
            table,
            coalesce_small_input(
                retained_df.unionByName(rows, allowMissingColumns=True)
            ),
        )
    else:
        draft.supersede(table, coalesce_small_input(keys), coalesce_small_input(rows))


def upsert(
    warehouse: Warehouse,
    lines: DataFrame,
    entity: str,
    *,
    tables: Sequence[str] | None = None,
    tidy: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Upsert the latest record for each id in ``lines``, replacing that id's existing rows.

    The lines (path, line_no, line) are assumed to be newer than any stored data. All tables are
    published together with the quarantined lines, and the operation is idempotent.
    Returns the merged ids. A later refresh tracks only the mirror's records, not upserted ones.

    Args:
        tables: the tables to merge into; defaults to all of the entity's existing tables.
        tidy: also deduplicate the main table by id, and rewrite every target table in sort order.
        strict: fail on a line that is not a JSON object instead of quarantining it.
    """
    spark = warehouse.spark
    existing_tables = [
        name
        for name, table in TABLES.items()
        if table.entity == entity and name in warehouse
    ]
    target_tables = [table_named(name) for name in tables or existing_tables]
    if {table.entity for table in target_tables} != {entity}:
        raise ValueError(
            f"an upsert of {entity!r} needs tables of that entity, and no others"
        )

    with scratch_folder(spark, entity) as folder, warehouse.draft() as draft:
        staging = EntityStaging(
            repartition_small_input(
                filter_snapshot_files(lines, [entity]), *SOURCE_POSITION_COLUMNS
            ),
            target_tables,
            folder,
            strict=strict,
        )
        latest_df = staging.records(LATEST)
        # Materialized separately, the ids can often be broadcast even when the full records cannot.
        merged_ids = save(latest_df.select("id"))

        def merge_table(table: Table) -> None:
            ids = merged_ids.toDF(table.key)
            rows = flatten_records(latest_df, table)
            if tidy:
                _rewrite_sorted(draft, table, ids, rows, folder)
            else:
                replace_rows(draft, table.name, ids, rows)

        quarantine_step = partial(merge_quarantine, draft, entity, staging.rejected())
        delete_history_step = partial(
            _delete_version_history, draft, entity, merged_ids
        )
        run_concurrently(
            spark,
            [
                *(partial(merge_table, table) for table in target_tables),
                quarantine_step,
                delete_history_step,
            ],
        )
        draft.notes[source_metadata_key(entity)] = MERGED
    return merged_ids


def merge_quarantine(draft: Draft, entity: str, rejected: DataFrame) -> None:
    """Upsert rejected lines into the entity's quarantine table, keyed by source position."""
    replace_rows(
        draft,
        ledger_table_name(QUARANTINE, entity),
        rejected.select(*SOURCE_POSITION_COLUMNS),
        rejected,
    )


def apply_delta(delta: Warehouse, warehouse: Warehouse) -> None:
    """Merge a delta (the output of a recent-only conversion), replacing the rows of every id it contains.

    As in an upsert, the delta's records are treated as the latest. Source deletions are only applied by a refresh.
    """
    if not delta.notes.get(DELTA_METADATA_KEY):
        raise ValueError(f"{delta.root} holds no delta")
    entities = [
        entity for entity in ENTITIES if ledger_table_name(ORIGINS, entity) in delta
    ]
    tables = [
        table
        for table in TABLES.values()
        if table.entity in entities and table.name in warehouse
    ]
    if missing_tables := [table.name for table in tables if table.name not in delta]:
        raise ValueError(
            f"the delta lacks {', '.join(missing_tables)}, which would go stale"
        )
    with scratch_folder(warehouse.spark, "delta") as folder, warehouse.draft() as draft:
        steps = []
        for entity in entities:
            ids, id_count = save_with_count(
                delta.read(ledger_table_name(ORIGINS, entity)).select("id").distinct(),
                folder,
            )
            steps.append(
                partial(
                    merge_quarantine,
                    draft,
                    entity,
                    delta.read(ledger_table_name(QUARANTINE, entity)),
                )
            )
            if id_count:
                draft.notes[source_metadata_key(entity)] = MERGED
                steps.append(partial(_delete_version_history, draft, entity, ids))
                steps += [
                    partial(
                        replace_rows,
                        draft,
                        table.name,
                        ids.toDF(table.key),
                        delta.read(table.name),
                    )
                    for table in tables
                    if table.entity == entity
                ]
        run_concurrently(warehouse.spark, steps)


def _delete_version_history(draft: Draft, entity: str, ids: DataFrame) -> None:
    if (versions_table := versions_table_name(entity)) in draft.warehouse:
        replace_rows(
            draft, versions_table, ids, draft.warehouse.read(versions_table).limit(0)
        )


def copy_tables(
    source: Warehouse, output: str, tables: Sequence[str], pinned: bool = False
) -> Warehouse:
    """Copy tables into another warehouse so they can be modified without affecting the originals."""
    target = Warehouse(source.spark, output)
    with target.draft() as draft:
        draft.pinned.update(tables if pinned else ())
        run_concurrently(
            source.spark,
            [lambda name=name: draft.write(name, source.read(name)) for name in tables],
        )
    return target


def _rewrite_sorted(
    draft: Draft, table: Table, ids: DataFrame, rows: DataFrame, folder: ManagedFolder
) -> None:
    if table.name in draft.warehouse:
        retained_df = skew_join(
            draft.warehouse.read(table.name), ids, table.key, how="left_anti"
        )
        rows = rows.unionByName(
            (
                deduplicate_by_precedence(retained_df, table)
                if table.is_main
                else retained_df
            ),
            allowMissingColumns=True,
        )
    TableLayout.of(table.name).write(draft, table.name, save(rows, folder))
