"""Convert a snapshot of nested JSON records into flat Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from citeloom.model import (
    CATALOG_ENTITIES,
    CORE_TABLES,
    ENTITIES,
    TABLES,
    Table,
    table_named,
)
from citeloom.operators.sizing import coalesce_small_input, repartition_small_input
from citeloom.operators.versions import FIRST, LATEST, deduplicate_by_key
from citeloom.plans.ledger import (
    FILES,
    ORIGINS,
    QUARANTINE,
    ledger_table_name,
    read_ledger,
)
from citeloom.plans.staging import EntityStaging
from citeloom.session import run_concurrently
from citeloom.sources.listings import (
    create_listing_df,
    file_changes,
    collect_files_by_entity,
)
from citeloom.sources.mirror import Mirror
from citeloom.sources.records import (
    SOURCE_POSITION_COLUMNS,
    filter_snapshot_files,
    filter_valid_records,
    parse_for_tables,
    flatten_records,
)
from citeloom.sources.scratch import save, scratch_folder
from citeloom.sources.versions import (
    entity_metadata_key,
    fingerprint,
    source_metadata_key,
    versions_table_name,
    records_to_versions,
)
from citeloom.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

# Keys of the metadata that a conversion publishes with its tables.
PROGRESS_METADATA_KEY = "conversion"
DELTA_METADATA_KEY = "holds_delta"


def _log_table(name: str) -> None:
    log.info("writing %s", name)


def convert(
    spark: SparkSession,
    snapshot: str | Mirror,
    output: str,
    *,
    tables: Sequence[str] | None = None,
    keep: str = FIRST,
    files_per_entity: int = 0,
    strict: bool = False,
    recent_only: bool = False,
    since: str | None = None,
    pinned: bool = False,
    workers: int = 8,
    on_table: Callable[[str], None] = _log_table,
) -> Warehouse:
    """Convert the snapshot at ``snapshot`` into tables in the warehouse at ``output``.

    Each entity is published as soon as all its tables are complete. Repeating the call resumes an
    interrupted run, skipping completed entities unless their files have changed. After a successful
    run, the same call converts everything again and overwrites the tables.

    Args:
        tables: the tables to write; defaults to the 33 core tables.
        keep: the deduplication policy. ``first`` keeps all works and authors and the first record per
            id of the other entities. ``latest`` keeps the latest record per id of every entity.
        files_per_entity: maximum number of files to read per entity, for trial runs; 0 reads all.
        strict: fail on a line that is not a JSON object instead of quarantining it.
        recent_only: write only an incremental delta; see :func:`convert_recent`.
        since: path to an earlier conversion whose processed files are excluded from the first delta.
        pinned: keep each table at ``<output>/<table>.parquet`` from now on, for other engines to read.
        workers: number of entities to convert concurrently; 1 converts them strictly in order.
        on_table: progress callback, called with the name of each table before it is written.
    """
    if keep not in (FIRST, LATEST):
        raise ValueError(f"keep must be {FIRST!r} or {LATEST!r}, not {keep!r}")
    if files_per_entity < 0:
        raise ValueError("files_per_entity must not be negative; 0 reads all files")
    if recent_only and files_per_entity:
        raise ValueError(
            "a delta takes all recent files; files_per_entity cannot limit it"
        )
    if pinned if recent_only else since:
        raise ValueError("since goes only with recent_only, and pinned only without it")
    mirror = snapshot if isinstance(snapshot, Mirror) else Mirror(spark, snapshot)
    warehouse = Warehouse(spark, output)
    if recent_only:
        options = {
            "tables": tables,
            "strict": strict,
            "workers": workers,
            "on_table": on_table,
        }
        return convert_recent(
            mirror,
            warehouse,
            processed=since and _read_processed_files(Warehouse(spark, since)),
            **options,
        )
    if warehouse.notes.get(DELTA_METADATA_KEY):
        raise ValueError(
            f"{warehouse.root} holds deltas; a full conversion needs a folder of its own"
        )

    tables_by_entity = group_tables_by_entity(tables)
    files_by_entity = collect_files_by_entity(mirror.listing(list(tables_by_entity)))
    input_files = {
        entity: files_by_entity[entity][: files_per_entity or None]
        for entity in tables_by_entity
    }
    options = {"keep": keep, "strict": strict, "pinned": pinned}
    target_states = {
        entity: options
        | {
            "tables": [table.name for table in entity_tables],
            "files": fingerprint(input_files[entity]),
        }
        for entity, entity_tables in tables_by_entity.items()
    }
    run_id, completed_entities = _start_run(warehouse, target_states)
    writer = _EntityWriter(mirror, keep, strict, on_table)

    def convert_entity(entity: str) -> None:
        with warehouse.draft() as draft:
            draft.pinned.update(target_states[entity]["tables"] if pinned else ())
            writer.write(
                draft,
                tables_by_entity[entity],
                to_read=input_files[entity],
                processed=input_files[entity],
            )
            draft.notes[entity_metadata_key(entity)] = {
                "run": run_id,
                **target_states[entity],
            }
            draft.notes[source_metadata_key(entity)] = target_states[entity]["files"]

    run_concurrently(
        spark,
        [
            partial(convert_entity, entity)
            for entity in tables_by_entity
            if entity not in completed_entities
        ],
        workers,
    )
    with warehouse.draft() as draft:
        draft.notes[PROGRESS_METADATA_KEY] = {"run": run_id, "open_since": None}
    return warehouse


def convert_recent(
    mirror: Mirror,
    warehouse: Warehouse,
    *,
    processed: DataFrame | None = None,
    tables: Sequence[str] | None = None,
    strict: bool = False,
    workers: int = 8,
    on_table: Callable[[str], None] = _log_table,
) -> Warehouse:
    """Write the latest record per id from files added or rewritten since the last incremental run.

    The delta is published together with the listing that marks its files as processed. This is a
    no-op if there are no new or rewritten files. ``processed`` is the baseline file listing for a
    warehouse that has not stored one yet.
    """
    if not warehouse.notes.get(DELTA_METADATA_KEY) and any(
        name in warehouse for name in TABLES
    ):
        raise ValueError(
            f"a delta would replace the full tables in {warehouse.root}; refresh them instead"
        )
    if processed is None or warehouse.notes.get(DELTA_METADATA_KEY):
        processed = read_ledger(warehouse, FILES)
    tables_by_entity = group_tables_by_entity(tables)
    files_by_entity = collect_files_by_entity(mirror.listing(list(tables_by_entity)))
    changes = file_changes(processed, files_by_entity)
    changed_files = {
        entity: [file for file in files_by_entity[entity] if file.path in changes]
        for entity in tables_by_entity
    }
    if not any(changed_files.values()):
        return warehouse

    writer = _EntityWriter(mirror, LATEST, strict, on_table)
    with warehouse.draft() as draft:
        steps = [
            partial(
                writer.write,
                draft,
                tables_by_entity[entity],
                changed_files[entity],
                files_by_entity[entity],
            )
            for entity in tables_by_entity
        ]
        run_concurrently(warehouse.spark, steps, workers)
        draft.notes[DELTA_METADATA_KEY] = True
    return warehouse


def extract_tables(
    lines_df: DataFrame, output: str, tables: Sequence[str], keep: str = FIRST
) -> Warehouse:
    """Write the given tables from a DataFrame of raw lines (path, line_no, line).

    Only the fields these tables need are parsed, and no ledger tables are written.
    """
    spark = lines_df.sparkSession
    warehouse = Warehouse(spark, output)

    def extract_entity(
        draft: Draft, entity: str, entity_tables: Sequence[Table]
    ) -> None:
        records_df = filter_valid_records(
            parse_for_tables(
                repartition_small_input(
                    filter_snapshot_files(lines_df, [entity]), *SOURCE_POSITION_COLUMNS
                ),
                entity_tables,
            )
        )
        if dedup_policy := resolve_dedup_policy(entity, keep):
            records_df = deduplicate_by_key(
                records_df, ["id"], SOURCE_POSITION_COLUMNS, dedup_policy
            )
        with scratch_folder(spark, entity) as folder:
            if len(entity_tables) > 1:
                records_df = coalesce_small_input(save(records_df, folder))
            run_concurrently(
                spark,
                [
                    partial(draft.write, table.name, flatten_records(records_df, table))
                    for table in entity_tables
                ],
            )

    with warehouse.draft() as draft:
        run_concurrently(
            spark,
            [
                partial(extract_entity, draft, *item)
                for item in group_tables_by_entity(tables).items()
            ],
        )
    return warehouse


def group_tables_by_entity(table_names: Sequence[str] | None) -> dict[str, list[Table]]:
    tables = (
        CORE_TABLES
        if table_names is None
        else [table_named(name) for name in dict.fromkeys(table_names)]
    )
    tables_by_entity = {
        entity: [table for table in tables if table.entity == entity]
        for entity in ENTITIES
    }
    return {
        entity: entity_tables
        for entity, entity_tables in tables_by_entity.items()
        if entity_tables
    }


def resolve_dedup_policy(entity: str, keep: str) -> str | None:
    """Return the entity's deduplication policy for the ``keep`` option, or None if all records are kept."""
    return keep if keep == LATEST or entity in CATALOG_ENTITIES else None


def _read_processed_files(warehouse: Warehouse) -> DataFrame:
    if PROGRESS_METADATA_KEY not in warehouse.notes:
        raise ValueError(f"{warehouse.root} holds no conversion to start from")
    return read_ledger(warehouse, FILES)


def _start_run(
    warehouse: Warehouse, target_states: Mapping[str, dict]
) -> tuple[int, set[str]]:
    """Register a new run. Return its id and the entities that interrupted runs already brought to the target state."""
    progress = warehouse.notes.get(
        PROGRESS_METADATA_KEY, {"run": 0, "open_since": None}
    )
    run_id = progress["run"] + 1
    first_incomplete_run_id = progress["open_since"] or run_id
    with warehouse.draft() as draft:
        draft.notes[PROGRESS_METADATA_KEY] = {
            "run": run_id,
            "open_since": first_incomplete_run_id,
        }

    def is_completed(entity: str) -> bool:
        metadata = dict(warehouse.notes.get(entity_metadata_key(entity), {"run": 0}))
        return (
            metadata.pop("run") >= first_incomplete_run_id
            and metadata == target_states[entity]
        )

    return run_id, set(filter(is_completed, target_states))


@dataclass(frozen=True)
class _EntityWriter:
    """Writes an entity's tables and ledgers in a single pass over its files."""

    mirror: Mirror
    keep: str
    strict: bool
    on_table: Callable[[str], None]

    def write(
        self,
        draft: Draft,
        tables: Sequence[Table],
        to_read: Sequence[Row],
        processed: Sequence[Row],
    ) -> None:
        spark = self.mirror.spark
        entity = tables[0].entity

        def write_table(name: str, df: DataFrame) -> None:
            self.on_table(name)
            draft.write(name, coalesce_small_input(df))

        def write_entity_tables(staging: EntityStaging) -> None:
            records_df = staging.records(resolve_dedup_policy(entity, self.keep))
            run_concurrently(
                spark,
                [
                    partial(write_table, table.name, flatten_records(records_df, table))
                    for table in tables
                ],
            )

        def write_ledgers(staging: EntityStaging) -> None:
            ledgers = {
                QUARANTINE: staging.rejected(),
                ORIGINS: staging.origins(),
                FILES: create_listing_df(spark, processed),
            }
            run_concurrently(
                spark,
                [
                    partial(write_table, ledger_table_name(name, entity), df)
                    for name, df in ledgers.items()
                ],
            )

        def write_versions(staging: EntityStaging) -> None:
            if not resolve_dedup_policy(entity, self.keep):
                write_table(
                    versions_table_name(entity),
                    records_to_versions(
                        staging.records_of(staging.repeated_ids()), tables
                    ),
                )

        with scratch_folder(spark, entity) as folder:
            lines_df = self.mirror.lines([file.path for file in to_read])
            staging = EntityStaging(
                lines_df, tables, folder, renumber=True, strict=self.strict
            )
            run_concurrently(
                spark,
                [
                    partial(step, staging)
                    for step in (write_entity_tables, write_ledgers, write_versions)
                ],
            )
