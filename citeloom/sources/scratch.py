"""Materialize intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
from contextlib import AbstractContextManager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from citeloom.session import switched_on
from citeloom.sources.files import FileStore, ManagedFolder, literal_path, unique_name

_folders: dict[str, ManagedFolder] = {}
_lock = threading.Lock()


def shared_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citeloom-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _folders:
            _folders[app_id] = FileStore(spark, shared_scratch_root(spark)).new_folder(
                "citeloom"
            )
        return _folders[app_id].path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up by :func:`clear_scratch` or at process exit."""
    return f"{_application_folder(spark)}/{unique_name(prefix)}"


def scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a temporary folder that is deleted when its ``with`` block exits."""
    return FileStore(spark, _application_folder(spark)).new_folder(prefix)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's intermediate tables. DataFrames that still depend on them become unreadable."""
    with _lock:
        folder = _folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()


@atexit.register
def _clear_at_exit() -> None:
    # The JVM may already have shut down.
    with suppress(Py4JError, OSError):
        for folder in _folders.values():
            folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each query instead of at garbage collection."""
    return switched_on(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled")


def save(df: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = (
        f"{folder.path}/{unique_name('rows')}"
        if folder
        else scratch_path(spark, "rows")
    )
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


def save_with_metrics(
    df: DataFrame, folder: ManagedFolder | None, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Like :func:`save`, but also return the SQL aggregates observed during the write."""
    observation = Observation()
    saved_df = save(
        df.observe(
            observation, *(expr(sql).alias(name) for name, sql in aggregates.items())
        ),
        folder,
    )
    return saved_df, observation.get


def save_with_count(
    df: DataFrame, folder: ManagedFolder | None = None, where: str = "true"
) -> tuple[DataFrame, int]:
    """Like :func:`save`, but also return the number of rows matching the ``where`` predicate."""
    saved_df, metrics = save_with_metrics(df, folder, count=f"count_if({where})")
    return saved_df, metrics["count"]
