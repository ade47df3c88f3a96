"""Read and write a snapshot mirror: gzipped JSON Lines files at ``data/<entity>/<folder>/<name>.gz``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    substring_index,
)

from citeloom.model import ENTITIES
from citeloom.operators.ordering import range_sort
from citeloom.operators.sizing import (
    cluster_parallelism,
    estimate_core_count,
    estimate_input_bytes,
    is_small_input,
    estimate_task_count,
    repartition_small_input,
)
from citeloom.session import run_concurrently
from citeloom.sources.files import (
    FileStore,
    decode_file_path,
    is_scannable,
    literal_path,
)
from citeloom.sources.listings import LISTING_COLUMNS, LISTING_SCHEMA
from citeloom.sources.literals import create_local_df
from citeloom.sources.records import (
    LINE_SCHEMA,
    SOURCE_POSITION_COLUMNS,
    filter_snapshot_files,
)
from citeloom.sources.task_files import concatenate_files, read_gzip_lines

# A file is outsized if it exceeds both this threshold and the average input size per task.
MIN_OUTSIZED_BYTES = 16 << 20


class Mirror:
    """Reader for the snapshot files under ``root``, a local folder or an object store URL.

    ``inventory`` is an existing file listing supplied by the store (path, size_bytes, modified_at).
    If provided, it is used without verification instead of listing folders.
    """

    def __init__(
        self, spark: SparkSession, root: str, inventory: DataFrame | None = None
    ):
        self.spark = spark
        self._store = FileStore(spark, root)
        self._inventory = inventory
        self.root = self._store.root

    def listing(self, entities: Sequence[str] = ENTITIES) -> DataFrame:
        """List snapshot files (entity, path, size_bytes, modified_at) without opening them."""
        files_df = (
            self._list_folders(entities) if self._inventory is None else self._inventory
        )
        return filter_snapshot_files(files_df.select(*LISTING_COLUMNS), entities)

    def lines(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files into one row per line: entity, path, line_no and line.

        ``line_no`` increments within each file from an arbitrary offset; see :func:`renumber_lines`.
        Gzip is not splittable, so a single task decompresses each file. Lines from outsized files are
        then repartitioned across all tasks, because parsing dominates the cost. Files that Spark's
        reader would skip, such as ``_1.gz``, are decompressed by Python tasks.
        """
        lines_df = self._scan(list(filter(is_scannable, paths)))
        if unscannable_paths := [path for path in paths if not is_scannable(path)]:
            fallback_df = read_gzip_lines(
                self.spark, self.root, unscannable_paths
            ).repartition(cluster_parallelism(self.spark), *SOURCE_POSITION_COLUMNS)
            return lines_df.union(filter_snapshot_files(fallback_df))
        return lines_df

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], f"entity string, {LINE_SCHEMA}")
        text_df = self.spark.read.text(
            [literal_path(f"{self.root}/{path}") for path in paths], lineSep="\n"
        )
        num_tasks = estimate_task_count(text_df)
        if is_small_input(text_df):
            lines_df = _add_line_metadata(text_df)
            return (
                lines_df.coalesce(1)
                if estimate_core_count(text_df) == 1
                else repartition_small_input(lines_df, *SOURCE_POSITION_COLUMNS)
            )
        # Spark pushes the file size filter down to the file listing, so each file is still read only once.
        is_outsized = col("_metadata.file_size") > max(
            estimate_input_bytes(text_df) // num_tasks, MIN_OUTSIZED_BYTES
        )
        return _add_line_metadata(text_df.filter(~is_outsized)).union(
            _add_line_metadata(text_df.filter(is_outsized)).repartition(
                num_tasks, *SOURCE_POSITION_COLUMNS
            )
        )

    def _list_folders(self, entities: Sequence[str]) -> DataFrame:
        if not self._store.exists(f"{self.root}/data"):
            raise FileNotFoundError(
                f"{self.root} is no snapshot: it has no data folder"
            )
        entity_folders = [
            f"data/{name}"
            for name in self._store.subfolders(f"{self.root}/data")
            if name in entities
        ]
        folders = [
            f"{parent}/{name}"
            for parent in entity_folders
            for name in self._store.subfolders(f"{self.root}/{parent}")
        ]

        def list_files(folder: str) -> list[tuple]:
            return [
                (
                    f"{folder}/{name}",
                    size,
                    datetime(1970, 1, 1) + timedelta(milliseconds=modified_ms),
                )
                for name, size, modified_ms in self._store.files(
                    f"{self.root}/{folder}"
                )
            ]

        listings = run_concurrently(
            self.spark, [partial(list_files, folder) for folder in folders]
        )
        return create_local_df(self.spark, chain(*listings), LISTING_SCHEMA)


def _add_line_metadata(text: DataFrame) -> DataFrame:
    relative_path = substring_index(
        decode_file_path(col("_metadata.file_path")), "/", -4
    )
    lines_df = text.select(
        relative_path.alias("path"),
        monotonically_increasing_id().alias("line_no"),
        "value",
    )
    return lines_df.selectExpr(
        "split_part(path, '/', 2) AS entity", *SOURCE_POSITION_COLUMNS, "value AS line"
    )


def renumber_lines(stored_df: DataFrame) -> DataFrame:
    """Convert ``line_no`` to 1-based line numbers within each file.

    ``stored_df`` must be a materialized, unfiltered copy of the output of :meth:`Mirror.lines`.
    """
    # Safe to collect: one row per file, so no larger than the path list passed to the reader.
    min_line_numbers = stored_df.groupBy("path").min("line_no").collect()
    offsets_df = create_local_df(
        stored_df.sparkSession, min_line_numbers, "path string, start bigint"
    )
    return (
        stored_df.join(offsets_df, "path")
        .withColumn("line_no", expr("line_no - start + 1"))
        .drop("start")
    )


def write_mirror(
    lines: DataFrame, root: str, inventory: DataFrame | None = None
) -> Mirror:
    """Write lines (path, line_no, line) as gzip files, to restore a mirror or replay repaired lines.

    Lines with non-snapshot paths are skipped, and existing files are never overwritten. Files listed
    in ``inventory`` that have no lines are created empty. Large files are sorted and compressed in
    parallel as part files, which the gzip format allows to be concatenated directly.
    """
    spark = lines.sparkSession
    store = FileStore(spark, root)
    store.make_folder(f"{store.root}/data")

    def resolve_target_path(path: str) -> str:
        if {".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} leaves its folder")
        return f"{store.root}/{path}"

    def commit_partition(folder: str) -> None:
        part_files = [
            f"{folder}/{name}" for name in store.names(folder) if name.endswith(".gz")
        ]
        merged_file = (
            part_files[0]
            if len(part_files) == 1
            else concatenate_files(spark, part_files, folder)
        )
        store.move(
            merged_file, resolve_target_path(unquote(folder.rpartition("/path=")[2]))
        )

    if is_small_input(lines):
        sorted_df = (
            filter_snapshot_files(lines)
            .repartition(estimate_task_count(lines), "path")
            .sortWithinPartitions(*SOURCE_POSITION_COLUMNS)
        )
    else:
        sorted_df = range_sort(filter_snapshot_files(lines), SOURCE_POSITION_COLUMNS)
    with store.new_folder("_incoming") as staging:
        writer = (
            sorted_df.select("path", "line")
            .write.partitionBy("path")
            .option("zlib.compress.level", "BEST_SPEED")
        )
        writer.text(staging.path, compression="gzip", lineSep="\n")
        partition_folders = [
            f"{staging.path}/{name}"
            for name in store.names(staging.path)
            if name.startswith("path=")
        ]
        run_concurrently(
            spark, [partial(commit_partition, folder) for folder in partition_folders]
        )

    mirror = Mirror(spark, root, inventory)
    if inventory is not None:
        for file in (
            mirror.listing()
            .join(lines.select("path").distinct(), "path", "left_anti")
            .collect()
        ):
            store.create(resolve_target_path(file.path))
    return mirror
