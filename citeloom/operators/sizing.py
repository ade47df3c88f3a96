"""Size estimates for choosing an execution plan from file sizes, without running a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom import settings
from citeloom.sources.files import ManagedFolder
from citeloom.sources.scratch import save

MIN_TASK_BYTES = 512 << 10
MIN_FILE_BYTES = 4 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the sources of ``df``. A source of unknown size is treated as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input is small enough that no skewed key can overload a task."""
    return estimate_input_bytes(df) <= int(
        settings.SMALL_INPUT_BYTES.get(df.sparkSession)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, assuming it is no larger than its input."""
    return estimate_input_bytes(df) <= int(
        settings.BROADCAST_BYTES.get(df.sparkSession)
    )


def cluster_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that should use the whole cluster regardless of input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_task_count(df: DataFrame) -> int:
    """Return the task count for a stage that scales with ``df``: one per core if small, else cluster parallelism."""
    return (
        df.sparkSession.sparkContext.defaultParallelism
        if is_small_input(df)
        else cluster_parallelism(df.sparkSession)
    )


def estimate_core_count(df: DataFrame, effort: int = 1) -> int:
    """Return how many cores to use: all of them, or fewer if task startup overhead would outweigh the work.

    ``effort`` is the processing cost per stored byte, relative to a sort.
    """
    target_tasks = effort * estimate_input_bytes(df) // MIN_TASK_BYTES
    return max(1, min(df.sparkSession.sparkContext.defaultParallelism, target_tasks))


def repartition_small_input(df: DataFrame, *keys: str, effort: int = 1) -> DataFrame:
    """Repartition a small input, which Spark would scan in one task, to parallelize expensive per-row work."""
    if is_small_input(df) and (num_cores := estimate_core_count(df, effort)) > 1:
        return df.repartition(num_cores, *keys)
    return df


def coalesce_small_input(df: DataFrame) -> DataFrame:
    """Coalesce a small input to avoid writing one tiny file per core."""
    return (
        df.coalesce(1 + estimate_input_bytes(df) // MIN_FILE_BYTES)
        if is_small_input(df)
        else df
    )


def materialize_for_reuse(
    df: DataFrame, folder: ManagedFolder | None = None
) -> DataFrame:
    """Materialize a DataFrame used by several branches, unless recomputing it is cheaper than writing it."""
    return df if is_small_input(df) else save(df, folder)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a lookup DataFrame whose input is too large to broadcast.

    It may be far smaller than its input, and writing it lets joins be planned from its actual size.
    """
    return df if can_broadcast(df) else save(df)
