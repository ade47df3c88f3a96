"""Mix sources according to target weights that may change during training. Implemented entirely in Spark SQL.

A source's *schedule* lists its weight at equally spaced points from the start of training to the end, with linear
interpolation between them. The schedule's integral determines the source's total word count, and its cumulative
integral how many of those words are needed by each point in training. Each source's documents are concatenated
in pseudorandom order, once per epoch. A copy of a document is positioned where the cumulative demand for its
source reaches the document's midpoint, found by inverting the cumulative integral. Sorting by that position
interleaves the sources in the scheduled proportions throughout training.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    greatest,
    least,
    lit,
    nvl,
    posexplode,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from citeloom.llm.frames import (
    RunningTotal,
    checkpoint_step,
    temp_column_name,
    exclusive_running_sum,
    with_struct_fields,
)
from citeloom.llm.words import word_count

Schedule = Sequence[float]

# Adds a ``schedule`` column to a DataFrame with one row per ``source``.
Schedules = Callable[[DataFrame], DataFrame]


def schedules_by_name(
    schedules: Mapping[str | None, Schedule], default: Schedule = (0,)
) -> Schedules:
    """Assign schedules by source name. Unlisted sources use ``default``, which excludes them unless overridden."""

    def assign_schedules(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), _schedule_literal(points))
            for name, points in schedules.items()
        ]
        return sources.withColumn(
            "schedule", coalesce(*cases, _schedule_literal(default))
        )

    return assign_schedules


def round_robin_schedules(*schedules: Schedule) -> Schedules:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""

    def assign_schedules(sources: DataFrame) -> DataFrame:
        sort_order = asc_nulls_last("source")
        partitioned = checkpoint_step(
            sources.repartitionByRange(sort_order).withColumn(
                "range", spark_partition_id()
            )
        )
        # One row per partition.
        partition_sizes = partitioned.groupBy("range").count()
        partition_offsets = partition_sizes.select(
            "range", exclusive_running_sum(col("count"), [], ["range"]).alias("start")
        )
        schedule_index = (
            col("start") + exclusive_running_sum(lit(1), ["range"], [sort_order])
        ) % len(schedules)
        schedule = array(*map(_schedule_literal, schedules))[schedule_index]
        return partitioned.join(partition_offsets, "range").select(
            *sources.columns, schedule.alias("schedule")
        )

    return assign_schedules


@dataclass(frozen=True)
class Curriculum:
    """A data mix of ``volume`` times the input word count, using each source at most ``max_epochs`` times.

    A source's shortfall is redistributed among the others by weight. Documents are never split, so a source
    misses its target by at most half a document. The mix is deterministic for the same rows and ``seed``,
    regardless of partitioning.

    The input requires a ``source`` column; null is a separate source. Null texts and texts without words have size 0
    and are never sampled. Every row counts as a document, including duplicates and rows with a null id.
    """

    schedules: Schedules
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.volume < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                "volume must not be negative, max_epochs must be positive, and both finite"
            )

    def place(self, docs: DataFrame) -> DataFrame:
        """Add each row's ``size`` in words, the ``source_size`` and ``target`` of its source, and the
        ``positions`` of its copies, each expressed as training progress from 0 to 1."""

        def build_result(row: Column) -> Column:
            return struct(
                row["amount"].alias("size"),
                row["total"].alias("source_size"),
                row["target"].alias("target"),
                _epoch_positions(row).alias("positions"),
            )

        return self._with(docs, build_result)

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return one row per copy, with its ``epoch`` and ``position``, globally sorted by position, then source."""
        positions_col, epoch_col, position_col = (
            temp_column_name(docs, f"copy_{label}")
            for label in ("positions", "epoch", "position")
        )
        with_positions = self._with(
            docs, lambda row: struct(_epoch_positions(row).alias(positions_col))
        )
        copies = with_positions.select(
            "*", posexplode(positions_col).alias(epoch_col, position_col)
        )
        result = with_struct_fields(
            copies,
            struct(col(epoch_col).alias("epoch"), col(position_col).alias("position")),
        )
        return result.drop(positions_col, epoch_col, position_col).orderBy(
            "position", "source"
        )

    def _with(
        self, docs: DataFrame, build_result: Callable[[Column], Column]
    ) -> DataFrame:
        # A non-null join key lets the join and the window share one shuffle.
        source_key = coalesce(concat(lit("="), "source"), lit(""))
        sort_key = xxhash64(lit(self.seed), "doc_id", "text")
        running_total = RunningTotal(
            docs, source_key, sort_key, word_count(col("text"))
        )
        sources = running_total.totals().withColumn(
            "source", expr("substring(nullif(group, ''), 2)")
        )
        sources = checkpoint_step(_with_integrals(self.schedules(sources)))
        return running_total.rows_with(
            build_result, sources.withColumn("target", self._targets(sources))
        )

    def _targets(self, sources: DataFrame) -> Column:
        """Compute target word counts by water-filling: scale up the weights, capped per source, to reach the volume."""
        weight = col("weight")
        max_words = col("total") * float(self.max_epochs)
        scale = 0.0
        while True:
            is_capped = (weight > 0) & (weight * scale >= max_words)
            total_words, capped_words, uncapped_weight = sources.agg(
                F.sum("total"),
                F.sum(when(is_capped, col("total"))),
                F.sum(when(~is_capped, weight)),
            ).first()
            remaining_words = self.volume * (total_words or 0) - self.max_epochs * (
                capped_words or 0
            )
            next_scale = remaining_words / uncapped_weight if uncapped_weight else scale
            if next_scale <= scale * (1 + 1e-12):
                return least(weight * scale, max_words)
            scale = next_scale


def _schedule_literal(schedule: Schedule) -> Column:
    """Convert a schedule to an array literal with at least two points."""
    if not schedule or not all(0 <= weight < math.inf for weight in schedule):
        raise ValueError(f"a schedule needs finite weights, none negative: {schedule}")
    points = [float(weight) for weight in schedule]
    return lit(points * 2 if len(points) == 1 else points)


def _with_integrals(sources: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative integral at each schedule point with unit spacing, and the mean ``weight``."""
    areas_expr = """transform(schedule, (point, at) ->
        aggregate(slice(schedule, 1, at + 1), 0D, (sum, weight) -> sum + weight) - (schedule[0] + point) / 2)"""
    return sources.withColumn("areas", expr(areas_expr)).withColumn(
        "weight", expr("element_at(areas, -1) / (size(areas) - 1)")
    )


def _epoch_positions(row: Column) -> Column:
    """Return the positions of a document's copies, one per epoch in which its midpoint falls within the target."""
    midpoint = row["before"] + row["amount"] / 2
    n_copies = when(
        row["amount"] > 0, ceil((row["target"] - midpoint) / row["total"])
    ).otherwise(0)
    offsets = transform(
        array_repeat(midpoint, n_copies.cast("int")),
        lambda base, epoch: base + epoch * row["total"],
    )
    return transform(
        offsets,
        lambda offset: _inverse_cdf(
            offset / row["target"], row["schedule"], row["areas"]
        ),
    )


def _inverse_cdf(fraction: Column, schedule: Column, areas: Column) -> Column:
    """Return the position at which ``fraction`` of a source's target is reached. The CDF is piecewise quadratic."""
    target_area = fraction * element_at(areas, -1)
    n_segments = size(areas) - 1
    segment = (
        least(size(F.filter(areas, lambda area: area <= target_area)), n_segments) - 1
    )
    remaining_area = target_area - areas[segment]
    start_weight = schedule[segment]
    weight_at_target = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (schedule[segment + 1] - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    return (
        segment
        + nvl(try_divide(2 * remaining_area, start_weight + weight_at_target), lit(0.0))
    ) / n_segments
