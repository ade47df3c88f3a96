"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, struct

from citeloom.operators.sizing import cluster_parallelism
from citeloom.session import switched_on
from citeloom.sources.files import ManagedFolder
from citeloom.sources.scratch import save

# Composite document key: rows with the same id but different text are different versions of a document.
KEY = ("doc_id", "version")


def checkpoint_step(df: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and clean up its upstream shuffle files, which are no longer needed."""
    with switched_on(
        df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    ):
        return save(df, folder)


def temp_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    name = temp_column_name(df, "result")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def apply_to_columns(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame], *columns: str
) -> DataFrame:
    """Apply ``operator`` to ``columns`` only, masking the rest with temporary names, and drop any columns it adds."""
    aliases = {
        name: temp_column_name(df, f"hidden_{i}")
        for i, name in enumerate(df.columns)
        if name not in columns
    }
    masked_df = df.toDF(*(aliases.get(name, name) for name in df.columns))
    return operator(masked_df).select(*masked_df.columns).toDF(*df.columns)


def text_version() -> Column:
    return F.hash("text")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the text and :data:`KEY` columns, dropping rows with a null id."""
    keyed_df = docs.select(
        "text", col("doc_id").cast("long"), text_version().alias("version")
    )
    return keyed_df.filter("doc_id IS NOT NULL")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Column
) -> DataFrame:
    """Keep the first row for each key. Each task drops its local duplicates before the shuffle."""
    row_number_col = temp_column_name(df, "turn")
    ranked_df = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    )
    return ranked_df.filter(col(row_number_col) == 1).drop(row_number_col)


def join_doc_results(
    docs: DataFrame,
    results_df: DataFrame,
    build_output: Callable[[Column], Column],
    once: bool = False,
) -> DataFrame:
    """Left join ``results_df`` to ``docs`` on :data:`KEY` and add the struct fields returned by ``build_output``.

    ``build_output`` receives the matching row as a struct, or null if there is no match. Results are never broadcast,
    however small their files are, because their row count grows with the corpus and their arrays with text length.
    With ``once``, documents are also deduplicated by key in the same shuffle.
    """
    result_col = temp_column_name(docs, "finding")
    version_col = temp_column_name(docs, "version")
    keyed_df = docs.withColumn(version_col, text_version())
    result = col(result_col)
    if once:
        keyed_df = deduplicate_by_key(keyed_df, ["doc_id", version_col], col("text"))
    join_condition = (col("doc_id") == result["doc_id"]) & (
        col(version_col) == result["version"]
    )
    joined_df = keyed_df.join(
        results_df.select(struct("*").alias(result_col)).hint("merge"),
        join_condition,
        "left",
    )
    return with_struct_fields(joined_df, build_output(result)).drop(
        result_col, version_col
    )


def exclusive_running_sum(
    amount: Column, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``amount`` over the preceding rows of each window partition, which must be small enough for one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window) - amount


class RunningTotal:
    """Distributed running sum of ``amount`` within groups of any size, ordered by ``draw``, a 64-bit hash.

    Each group is split into buckets by hash range, several per task. Only the bucket totals are combined in a
    single partition, so even a heavily skewed group is spread across the cluster.
    """

    def __init__(self, df: DataFrame, group: Column, draw: Column, amount: Column):
        self._names = {
            label: temp_column_name(df, f"running_{label}")
            for label in ("group", "draw", "amount", "part")
        }
        self._group, self._draw, self._amount, self._part = map(
            col, self._names.values()
        )
        bucket_id = shiftright(
            self._draw, 64 - (4 * cluster_parallelism(df.sparkSession)).bit_length()
        )
        labelled_df = df.withColumns(
            dict(zip(self._names.values(), (group, draw, amount)))
        )
        self._rows = labelled_df.withColumn(self._names["part"], bucket_id)
        buckets = self._rows.groupBy(
            self._group.alias("group"), self._part.alias("part")
        )
        self._parts = checkpoint_step(buckets.agg(F.sum(self._amount).alias("amount")))

    def totals(self) -> DataFrame:
        """Return one row per ``group`` with its ``total``."""
        return self._parts.groupBy("group").agg(F.sum("amount").alias("total"))

    def rows_with(
        self,
        build_output: Callable[[Column], Column],
        group_attrs: DataFrame | None = None,
    ) -> DataFrame:
        """Add the struct fields returned by ``build_output``, which receives a struct of each row's ``group``,
        ``amount``, exclusive running sum (``before``), and the columns of ``group_attrs`` (one row per group).
        """
        buckets = self._parts.select(
            "group",
            "part",
            exclusive_running_sum(col("amount"), ["group"], ["part"]).alias("before"),
        )
        if group_attrs is not None:
            buckets = buckets.join(group_attrs, "group")
        name = temp_column_name(self._rows, "running")
        stats = col(name)
        join_condition = (self._group == stats["group"]) & (self._part == stats["part"])
        df = self._rows.join(buckets.select(struct("*").alias(name)), join_condition)
        sum_in_bucket = exclusive_running_sum(
            self._amount, [self._group, self._part], [self._draw, self._amount]
        )
        row_stats = stats.withField(
            "before", stats["before"] + sum_in_bucket
        ).withField("amount", self._amount)
        return with_struct_fields(
            df.withColumn(name, row_stats), build_output(stats)
        ).drop(name, *self._names.values())
