"""A folder of Parquet tables with atomic multi-table commits.

Jobs never overwrite data. They write plain Parquet to a new ``batch-*`` folder, then commit by adding a
small numbered manifest to ``_releases`` that lists each table's current paths. Readers use the latest
release, so they never see a partial write and an interrupted job leaves the previous state readable,
even on object stores without atomic directory renames. Updates are merge-on-read: they append new rows and
the keys they replace. Reads filter out the replaced rows, and a sort rewrites the table without them.

A *pinned* table is instead always stored in full at ``<table>.parquet``, where any engine can read it. Each new
version is fully written, committed and renamed to that path; the previous version is retained in ``replaced-*``.
Tables discovered at such a path are treated as pinned, so a plain folder of them is also a valid warehouse.

Only one application should write to a warehouse at a time.
"""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from citeloom.sources.files import FileStore, literal_path, unique_name

# A row's index within its file, used to recover the order of rows derived from the same record.
ROW_INDEX = "_row_index"

_KEYS_SUFFIX = ".replaced-keys"

_publish_lock = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when another job or tool has written to a table that this job was using."""


@dataclass(frozen=True)
class Release:
    """The manifest of one warehouse version: each table's relative paths and schema, plus job metadata.

    ``replaces`` maps each update path to the key columns on which it replaces rows from the table's earlier paths.
    """

    number: int = 0
    paths: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)
    replaces: dict[str, list[str]] = field(default_factory=dict)
    pinned: list[str] = field(default_factory=list)


def write_parquet(
    df: DataFrame, path: str, options: Mapping[str, object] | None = None
) -> None:
    """Write Snappy-compressed Parquet with statistics. ``path`` must not already exist."""
    df.write.options(**(options or {})).parquet(path, compression="snappy")


def data_files(df: DataFrame) -> list[str]:
    """Return the data file URIs of a table read from a warehouse, excluding replaced-key files."""
    return [
        file
        for file in df.inputFiles()
        if not file.rpartition("/")[0].endswith(_KEYS_SUFFIX)
    ]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = FileStore(spark, root)
        self.root = self.store.root
        self.release = self._newest_release()

    def __contains__(self, table: str) -> bool:
        return table in self.release.paths

    @property
    def tables(self) -> list[str]:
        return sorted(self.release.paths)

    @property
    def notes(self) -> Mapping[str, object]:
        return self.release.notes

    def paths(self, table: str) -> list[str]:
        """Return a table's data paths, which may still contain replaced rows (see :meth:`has_replaced_rows`)."""
        if table not in self:
            raise FileNotFoundError(f"{self.root} has no table {table}")
        committed_paths = [f"{self.root}/{path}" for path in self.release.paths[table]]
        fixed_path = self._fixed_path(table)
        if table in self.release.pinned:
            # A new version stays at its committed path until it is renamed to the fixed path.
            return (
                committed_paths
                if self.store.exists(committed_paths[0])
                else [fixed_path]
            )
        if fixed_path not in committed_paths and self.store.exists(fixed_path):
            raise ConcurrentWriteError(
                f"{fixed_path} was put beside the released table {table}; move one of them away"
            )
        return committed_paths

    def has_replaced_rows(self, table: str) -> bool:
        """Return whether a table's files contain rows replaced by updates. Only :meth:`read` filters them out."""
        return any(path in self.release.replaces for path in self.release.paths[table])

    def version_of(self, table: str) -> str:
        """Return a version string that changes with the table, even when another tool replaces a pinned table."""
        modified_at = self.store.modified_at(self.paths(table)[-1])
        # The last path is unique to the most recent write.
        return f"/{self.release.paths[table][-1]}@{modified_at}"

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        with_row_index: bool = False,
    ) -> DataFrame:
        """Read a table as of the release this instance opened or last published, or a pinned table's current data."""
        paths = self.paths(table)
        if (
            not schema
            and table in self.release.schemas
            and table not in self.release.pinned
        ):
            schema = StructType.fromJson(self.release.schemas[table])

        def scan(*folders: str) -> DataFrame:
            df = (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(*map(literal_path, folders))
            return (
                df.selectExpr("*", f"_metadata.row_index AS {ROW_INDEX}")
                if with_row_index
                else df
            )

        if not self.has_replaced_rows(table):
            return scan(*paths)
        layers, deletes_by_keys = [[]], defaultdict(list)
        for path, relative_path in zip(paths, self.release.paths[table]):
            if keys := self.release.replaces.get(relative_path):
                deletes_by_keys[tuple(keys)].append(
                    scan(path + _KEYS_SUFFIX).select(
                        *keys, lit(len(layers)).alias("_by")
                    )
                )
                layers.append([])
            layers[-1].append(path)
        df = reduce(
            DataFrame.union,
            (
                scan(*layer).withColumn("_layer", lit(i))
                for i, layer in enumerate(layers)
            ),
        )
        for keys, delete_dfs in deletes_by_keys.items():
            tombstones = reduce(DataFrame.union, delete_dfs)
            df = df.join(
                tombstones,
                [*(df[key] == tombstones[key] for key in keys), expr("_layer < _by")],
                "left_anti",
            )
        return df.drop("_layer")

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Stage writes and commit them atomically when the block exits, or discard them if it raises."""
        base_release = self.release
        folder = self.store.new_folder("batch")
        draft = Draft(self, folder.path)
        try:
            yield draft
        except BaseException:
            folder.remove()
            raise
        try:
            if draft.paths or draft.notes:
                self._publish(draft, base_release)
        except ConcurrentWriteError:
            # Clean up only on a conflict. After any other error the commit may have succeeded, so its data must stay.
            folder.remove()
            raise
        if not self.store.names(folder.path):
            folder.remove()

    def superseded_paths(self) -> list[str]:
        """Return the data paths that the current release does not reference.

        They are retained for active readers and for rollback. An operator can delete them
        while no job is running.
        """
        referenced = {path for table in self.tables for path in self.paths(table)}
        referenced |= {
            f"{self.root}/{path}{_KEYS_SUFFIX}" for path in self.release.replaces
        }
        ancestor_dirs = {
            path.rsplit("/", levels)[0] for path in referenced for levels in (1, 2)
        } | {self.root}

        def find_unreferenced(path: str) -> Iterator[str]:
            if path in ancestor_dirs:
                for name in self.store.names(path):
                    if name.startswith(("batch-", "replaced-")) or name.endswith(
                        (".parquet", _KEYS_SUFFIX)
                    ):
                        yield from find_unreferenced(f"{path}/{name}")
            elif path not in referenced:
                yield path

        return list(find_unreferenced(self.root))

    def _newest_release(self) -> Release:
        manifests = [
            name
            for name in self.store.names(f"{self.root}/_releases")
            if name.endswith(".json")
        ]
        release = Release()
        if manifests:
            release = Release(
                **json.loads(
                    self.store.read_text(f"{self.root}/_releases/{manifests[-1]}")
                )
            )
        for name in self.store.names(self.root):
            if (
                name.endswith(".parquet")
                and (table := name.removesuffix(".parquet")) not in release.pinned
            ):
                if release.paths.setdefault(table, [name]) == [name]:
                    release.pinned.append(table)
        return release

    def _release_path(self, number: int) -> str:
        return f"{self.root}/_releases/{number:010d}.json"

    def _fixed_path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def _publish(self, draft: Draft, base_release: Release) -> None:
        with _publish_lock:
            is_stale = self.store.exists(self._release_path(self.release.number + 1))
            latest = self._newest_release() if is_stale else self.release
            for table in draft.paths:
                if latest.paths.get(table) != base_release.paths.get(table):
                    raise ConcurrentWriteError(
                        f"{table} in {self.root} changed while it was being rewritten"
                    )
            paths = latest.paths | draft.paths
            replaces = latest.replaces | draft.replaces
            release = Release(
                latest.number + 1,
                paths,
                latest.schemas | draft.schemas,
                latest.notes | draft.notes,
                {
                    path: replaces[path]
                    for table_paths in paths.values()
                    for path in table_paths
                    if path in replaces
                },
                sorted({*latest.pinned, *(draft.pinned & draft.paths.keys())}),
            )
            self.store.create(f"{draft.folder}/_release", json.dumps(asdict(release)))
            self.store.move(
                f"{draft.folder}/_release", self._release_path(release.number)
            )
            self.release = release
            self._put_pinned_in_place()

    def _put_pinned_in_place(self) -> None:
        """Move committed versions of pinned tables to their fixed paths, including any left by an interrupted job."""
        backup_dir = f"{self.root}/{unique_name('replaced')}"
        for table in self.release.pinned:
            (current_path,), fixed_path = self.paths(table), self._fixed_path(table)
            if current_path != fixed_path:
                if self.store.exists(fixed_path):
                    self.store.move(fixed_path, f"{backup_dir}/{table}.parquet")
                self.store.move(current_path, fixed_path)


class Draft:
    """Staged writes that are not yet visible to readers. Different tables may be written from different threads.

    Add a table to ``pinned`` before writing it to store it at its fixed path from then on.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        self.warehouse = warehouse
        self.folder = folder
        self.paths: dict[str, list[str]] = {}
        self.schemas: dict[str, dict] = {}
        self.notes: dict[str, object] = {}
        self.replaces: dict[str, list[str]] = {}
        self.pinned = set(warehouse.release.pinned)

    def write(
        self, table: str, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> None:
        """Replace the table's contents with ``df``."""
        write_parquet(df, self._target(table), options)
        self._record(table, df.schema)

    def append(self, table: str, df: DataFrame) -> None:
        if table not in self.warehouse:
            self.write(table, df)
        elif table in self.pinned:
            self.write(
                table,
                self.warehouse.read(table).unionByName(df, allowMissingColumns=True),
            )
        else:
            self.write(table, df)
            self.paths[table] = self.warehouse.release.paths[table] + self.paths[table]

    def supersede(self, table: str, keys_df: DataFrame, df: DataFrame) -> None:
        """Append ``df`` to an existing table and logically delete earlier rows matching ``keys_df`` on its columns."""
        if table in self.pinned:
            raise ValueError(f"{table} is pinned, and so has to be written whole")
        self.append(
            table,
            self.warehouse.read(table)
            .limit(0)
            .unionByName(df, allowMissingColumns=True),
        )
        write_parquet(keys_df, self._target(table) + _KEYS_SUFFIX)
        self.replaces[self.paths[table][-1]] = keys_df.columns

    def adopt(self, table: str, folder: str, schema: StructType) -> None:
        """Replace the table's contents by moving in a Parquet folder that this run wrote to the same store."""
        self.warehouse.store.move(folder, self._target(table))
        self._record(table, schema)

    def _target(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _record(self, table: str, schema: StructType) -> None:
        self.paths[table] = [
            self._target(table).removeprefix(f"{self.warehouse.root}/")
        ]
        self.schemas[table] = schema.jsonValue()
