"""The source and sink shared by all streams: an inbox folder of lines and a warehouse that commits micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citeloom.sources.files import FileStore, ManagedFolder, is_scannable, literal_path
from citeloom.sources.mirror import Mirror, renumber_lines
from citeloom.sources.records import LINE_SCHEMA, filter_snapshot_files
from citeloom.sources.scratch import save, scratch_folder
from citeloom.sources.warehouse import Draft, Warehouse, write_parquet

FILES_PER_BATCH = 1000


def read_inbox(
    spark: SparkSession, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream (path, line_no, line) rows from Parquet files that arrive anywhere under ``inbox``."""
    reader = spark.readStream.schema(LINE_SCHEMA).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(inbox)


def stream_mirror_to_inbox(
    mirror: Mirror, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that writes the lines of each new gzip file in the mirror to ``inbox``.

    Each delivery is staged and then renamed into place, so the inbox requires atomic directory renames.
    Files that are later modified or deleted are not detected; a refresh handles those. Spark's file source
    ignores names such as ``_1.gz``, so these files are listed separately at startup and on every batch.
    """
    spark = mirror.spark
    store = FileStore(mirror.spark, inbox)

    def ingest_files(delivery_id: str, paths: list[str]) -> None:
        delivery_path = f"{store.root}/delivery-{delivery_id}"
        if store.exists(delivery_path):
            return
        with scratch_folder(spark, "lines") as scratch_dir, store.new_folder(
            "_incoming"
        ) as staging_dir:
            write_parquet(
                renumber_lines(save(mirror.lines(paths), scratch_dir)).drop("entity"),
                staging_dir.path,
            )
            store.move(staging_dir.path, delivery_path)

    def ingest_unscannable_files() -> None:
        for file in mirror.listing().collect():
            if not is_scannable(file.path):
                ingest_files(sha256(file.path.encode()).hexdigest(), [file.path])

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        ingest_files(
            f"{batch_id:010d}",
            [file.path for file in files_df.collect() if is_scannable(file.path)],
        )
        ingest_unscannable_files()

    ingest_unscannable_files()
    # The stream is only used for file discovery; the content column is never selected.
    discovered_df = spark.readStream.load(
        f"{literal_path(mirror.root)}/data/*/*/*.gz",
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        maxFilesPerTrigger=FILES_PER_BATCH,
    )
    files_df = filter_snapshot_files(
        discovered_df.selectExpr("substring_index(path, '/', -4) AS path")
    )
    return _start_stream(
        files_df.writeStream.foreachBatch(ingest_batch),
        f"{store.root}/_progress",
        every,
    )


def publish_batches(
    stream: DataFrame,
    output: str,
    name: str,
    process_batch: Callable[[DataFrame, Draft, ManagedFolder], None],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` to write each micro-batch to a draft of the ``output`` warehouse.

    The batch id is committed in the same release as the tables, so a batch that Spark replays after
    a crash is detected and skipped. The checkpoint is also stored in the warehouse, so it cannot be
    paired with the wrong one. If ``every`` sets a trigger interval, such as ``"1 minute"``, the stream
    runs until stopped; otherwise it processes all available data and terminates.
    """
    metadata_key = f"stream_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, output)
        if batch_id <= warehouse.notes.get(metadata_key, -1):
            # Consume the replayed batch anyway: a stateful stream only commits its state when the batch is read.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_folder(
            batch_df.sparkSession, name
        ) as scratch_dir, warehouse.draft() as draft:
            process_batch(batch_df, draft, scratch_dir)
            draft.notes[metadata_key] = batch_id

    warehouse = Warehouse(stream.sparkSession, output)
    checkpoint_path = f"{warehouse.root}/_streams/{name}"
    if metadata_key in warehouse.notes and not warehouse.store.exists(checkpoint_path):
        raise FileNotFoundError(
            f"{checkpoint_path} is missing, so new batches could not be told from published ones"
        )
    return _start_stream(
        stream.writeStream.outputMode(mode).foreachBatch(commit_batch),
        checkpoint_path,
        every,
    )


def _start_stream(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
