"""Incrementally refresh converted tables after a sync has added, rewritten or removed files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count_if, expr, lit

from citeloom.model import ENTITIES, TABLES, Table
from citeloom.operators.joins import KeySet, rows_matching, skew_join
from citeloom.operators.sizing import coalesce_small_input, materialize_for_reuse
from citeloom.operators.versions import FIRST
from citeloom.plans.convert import resolve_dedup_policy
from citeloom.plans.ledger import (
    FILES,
    ORIGINS,
    QUARANTINE,
    ledger_table_name,
    read_ledger,
)
from citeloom.plans.merge import replace_rows
from citeloom.plans.staging import EntityStaging
from citeloom.session import run_concurrently
from citeloom.sources.files import ManagedFolder
from citeloom.sources.listings import (
    create_listing_df,
    file_changes,
    collect_files_by_entity,
)
from citeloom.sources.literals import create_local_df
from citeloom.sources.mirror import Mirror
from citeloom.sources.records import SOURCE_POSITION_COLUMNS, flatten_records
from citeloom.sources.scratch import save, scratch_folder
from citeloom.sources.versions import (
    MERGED,
    build_version_rows,
    entity_metadata_key,
    fingerprint,
    versions_to_table_rows,
    source_metadata_key,
    versions_table_name,
    records_to_versions,
)
from citeloom.sources.warehouse import ROW_INDEX, Draft, Warehouse

_CHANGE_TYPE_EXPR = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change"


def refresh(mirror: Mirror, warehouse: Warehouse, *, strict: bool = False) -> DataFrame:
    """Incrementally update the tables to match a full conversion of the mirror with the same options.

    New and rewritten files are read. For deduplicated entities, an unchanged file is reread only if one of its
    records replaces a removed record; for entities that keep all records, it is never reread. All tables and the
    file listing are published together. Returns the entity, id and change (inserted, updated or deleted) for each
    id whose rows changed.
    """
    spark = warehouse.spark
    entities = _refreshable_entities(warehouse)
    files_by_entity = collect_files_by_entity(mirror.listing(entities))
    changes = file_changes(read_ledger(warehouse, FILES), files_by_entity)

    def refresh_entity(
        draft: Draft, entity: str, entity_changes: Mapping[str, str]
    ) -> DataFrame:
        with scratch_folder(spark, entity) as folder:
            changed_df = _EntityRefresh(
                draft, mirror, entity, entity_changes, strict, folder
            ).run(files_by_entity[entity])
        return changed_df.select(lit(entity).alias("entity"), "id", "change")

    with warehouse.draft() as draft:
        steps = []
        for entity in entities:
            if entity_changes := {
                path: change
                for path, change in changes.items()
                if path.startswith(f"data/{entity}/")
            }:
                steps.append(partial(refresh_entity, draft, entity, entity_changes))
        changed_dfs = run_concurrently(spark, steps)
    return reduce(
        DataFrame.union,
        changed_dfs,
        create_local_df(spark, [], "entity string, id string, change string"),
    )


def _refreshable_entities(warehouse: Warehouse) -> list[str]:
    metadata_by_entity = {
        entity: metadata
        for entity in ENTITIES
        if (metadata := warehouse.notes.get(entity_metadata_key(entity)))
    }
    if not metadata_by_entity:
        raise ValueError(
            f"{warehouse.root} must be converted before it can be refreshed"
        )
    for name, table in TABLES.items():
        # The ledgers cover only an entity's last conversion, so a table from an earlier one cannot be refreshed.
        if (
            name in warehouse
            and table.entity in metadata_by_entity
            and name not in metadata_by_entity[table.entity]["tables"]
        ):
            raise ValueError(
                f"{name} would go stale; convert it together with the other tables of {table.entity}"
            )
    for entity, metadata in metadata_by_entity.items():
        has_lineage = (
            versions_table_name(entity) in warehouse
            and warehouse.notes.get(source_metadata_key(entity)) != MERGED
        )
        if not resolve_dedup_policy(entity, metadata["keep"]) and not has_lineage:
            raise ValueError(
                f"not all rows of {entity} can be traced to a snapshot file; convert them again"
            )
    return list(metadata_by_entity)


class _EntityRefresh:
    """Applies one entity's new, rewritten and removed files to a draft."""

    def __init__(
        self,
        draft: Draft,
        mirror: Mirror,
        entity: str,
        changes: Mapping[str, str],
        strict: bool,
        folder: ManagedFolder,
    ):
        self._draft = draft
        self._mirror = mirror
        self._entity = entity
        self._changes = changes
        self._folder = folder
        self._note = draft.warehouse.notes[entity_metadata_key(entity)]
        self._tables = [TABLES[name] for name in self._note["tables"]]
        self._fresh = self._stage(
            [path for path, change in changes.items() if change != "removed"], strict
        )
        retracted_paths = [path for path, change in changes.items() if change != "new"]
        self._retracted = create_local_df(
            mirror.spark, zip(retracted_paths), "path string"
        )

    def run(self, current_files: Sequence[Row]) -> DataFrame:
        """Write the tables and ledgers, and return the changed ids with their ``change`` type."""
        draft = self._draft
        entity = self._entity
        spark = self._mirror.spark
        dedup_policy = resolve_dedup_policy(entity, self._note["keep"])
        changed_df, replacements = (
            self._one_record_per_id(dedup_policy)
            if dedup_policy
            else self._all_records()
        )
        replacements[ledger_table_name(ORIGINS, entity)] = (
            self._retracted,
            self._fresh.origins(),
        )
        replacements[ledger_table_name(QUARANTINE, entity)] = (
            self._retracted,
            self._fresh.rejected(),
        )
        steps = [
            partial(replace_rows, draft, name, *replacement)
            for name, replacement in replacements.items()
        ]
        steps.append(
            partial(
                draft.write,
                ledger_table_name(FILES, entity),
                coalesce_small_input(create_listing_df(spark, current_files)),
            )
        )
        run_concurrently(spark, steps)
        files_fingerprint = fingerprint(current_files)
        draft.notes.update(
            {
                entity_metadata_key(entity): self._note | {"files": files_fingerprint},
                source_metadata_key(entity): files_fingerprint,
            }
        )
        return changed_df

    def _one_record_per_id(
        self, dedup_policy: str
    ) -> tuple[DataFrame, dict[str, tuple[DataFrame, DataFrame]]]:
        """Return the ids whose deduplicated record changed, and the (keys, rows) replacement for each table."""
        dedup_expr = f"{'min' if dedup_policy == FIRST else 'max'}(struct(path, line_no, digest))"
        diff_df = _aggregate_before_and_after(self._history(), dedup_expr).filter(
            "old.digest IS DISTINCT FROM new.digest"
        )
        changed_df = save(diff_df.selectExpr("id", _CHANGE_TYPE_EXPR, "new.path"))
        candidates_df = self._fresh.records(dedup_policy)
        source_files = changed_df.select("path").dropna().distinct().collect()
        if paths_to_reread := [
            file.path for file in source_files if file.path not in self._changes
        ]:
            candidates_df = candidates_df.unionByName(
                self._stage(paths_to_reread).records(dedup_policy)
            )
        deduplicated_df = save(
            candidates_df.join(changed_df, ["id", "path"], "left_semi"), self._folder
        )
        changed_ids = changed_df.select("id")
        return changed_df, {
            table.name: (
                changed_ids.toDF(table.key),
                flatten_records(deduplicated_df, table),
            )
            for table in self._tables
        }

    def _all_records(self) -> tuple[DataFrame, dict[str, tuple[DataFrame, DataFrame]]]:
        """Return the changed ids and the (keys, rows) replacement for each table, without deduplicating.

        Incoming rows are appended. If one of an id's records was retracted, all of that id's rows are
        deleted and the rows from its remaining records are reinserted.
        """
        warehouse = self._draft.warehouse
        versions_table = versions_table_name(self._entity)
        history_df = save(self._history(), self._folder)
        count_exprs = (
            count_if(flag).alias(f"records_{flag}") for flag in ("before", "after")
        )
        id_summary_df = save(
            _aggregate_before_and_after(
                history_df, "sum(CAST(digest AS decimal(38, 0)))", *count_exprs
            )
        )
        ids_to_rebuild = save(
            history_df.filter("NOT after").select("id").distinct(), self._folder
        )
        retained_versions_df = rows_matching(
            warehouse.read(versions_table), "id", ids_to_rebuild
        ).join(self._retracted, "path", "left_anti")
        retained_versions_df, incoming_df = (
            save(retained_versions_df, self._folder),
            self._fresh.records(),
        )
        replacements = {
            table.name: (
                ids_to_rebuild.toDF(table.key),
                flatten_records(incoming_df, table).union(
                    versions_to_table_rows(retained_versions_df, table)
                ),
            )
            for table in self._tables
        }

        duplicates_df = id_summary_df.filter("records_after > 1")
        newly_duplicated_ids = duplicates_df.filter("records_before = 1").select("id")
        backfill_positions_df = save(
            history_df.filter("before AND after")
            .join(newly_duplicated_ids, "id")
            .select("id", *SOURCE_POSITION_COLUMNS),
            self._folder,
        )
        incoming_versions_df = records_to_versions(
            self._fresh.records_of(duplicates_df.select("id")), self._tables
        )
        replacements[versions_table] = (
            self._retracted,
            incoming_versions_df.unionByName(
                self._versions_of_stored(backfill_positions_df)
            ),
        )
        return (
            id_summary_df.filter("old IS DISTINCT FROM new").selectExpr(
                "id", _CHANGE_TYPE_EXPR
            ),
            replacements,
        )

    def _versions_of_stored(self, positions_df: DataFrame) -> DataFrame:
        """Build version ledger rows for existing records whose id was previously unique.

        Each was the only record for its id, so all of that id's stored rows can be attributed to it.
        """
        warehouse = self._draft.warehouse
        existing_versions_df = warehouse.read(versions_table_name(self._entity)).filter(
            "ordinal IS NULL"
        )
        positions_df = save(
            positions_df.join(
                existing_versions_df, list(SOURCE_POSITION_COLUMNS), "left_anti"
            ).select("id", *SOURCE_POSITION_COLUMNS),
            self._folder,
        )
        ids = KeySet(positions_df.select("id"))

        def read_rows_with_positions(table: Table) -> DataFrame:
            existing_df = warehouse.read(table.name, table.schema, with_row_index=True)
            matched_df = rows_matching(
                existing_df.withColumnRenamed(ROW_INDEX, "ordinal"), table.key, ids
            )
            return matched_df.join(
                positions_df.withColumnRenamed("id", table.key), table.key
            )

        return build_version_rows(
            positions_df,
            {table.name: read_rows_with_positions(table) for table in self._tables},
        )

    def _history(self) -> DataFrame:
        """Return all record origins for the affected ids, flagged as present ``before`` and ``after`` the sync."""
        existing_df = self._draft.warehouse.read(
            ledger_table_name(ORIGINS, self._entity)
        )
        incoming_df = self._fresh.origins()
        flagged_existing_df = existing_df.join(
            self._retracted.withColumn("is_gone", lit(True)), "path", "left"
        )
        flagged_existing_df = flagged_existing_df.selectExpr(
            *incoming_df.columns, "true AS before", "is_gone IS NULL AS after"
        )
        flagged_incoming_df = incoming_df.selectExpr(
            "*", "false AS before", "true AS after"
        )
        affected_ids = materialize_for_reuse(
            flagged_existing_df.filter("NOT after")
            .union(flagged_incoming_df)
            .select("id")
            .distinct(),
            self._folder,
        )
        return skew_join(
            flagged_existing_df, affected_ids, "id", how="left_semi"
        ).unionByName(flagged_incoming_df)

    def _stage(self, paths: Sequence[str], strict: bool = False) -> EntityStaging:
        return EntityStaging(
            self._mirror.lines(paths),
            self._tables,
            self._folder,
            renumber=True,
            strict=strict,
        )


def _aggregate_before_and_after(
    history_df: DataFrame, agg_expr: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each id's records before the sync (``old``) and after it (``new``)."""
    return history_df.groupBy("id").agg(
        expr(f"{agg_expr} FILTER (WHERE before) AS old"),
        expr(f"{agg_expr} FILTER (WHERE after) AS new"),
        *extra_aggs,
    )
