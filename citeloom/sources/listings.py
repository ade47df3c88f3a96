"""Snapshot file listings and change detection between them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession

from citeloom.model import ENTITIES
from citeloom.sources.literals import create_local_df
from citeloom.sources.records import filter_snapshot_files

LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz"
LISTING_COLUMNS = ("path", "size_bytes", "modified_at")


def collect_files_by_entity(listing_df: DataFrame) -> dict[str, list[Row]]:
    """Group a listing's files by entity, in snapshot order.

    The listing is collected to the driver because Spark's reader takes its paths as a list.
    """
    files = sorted(listing_df.select(*LISTING_COLUMNS).collect())
    return {
        entity: [file for file in files if file.path.startswith(f"data/{entity}/")]
        for entity in ENTITIES
    }


def create_listing_df(spark: SparkSession, *file_groups: Iterable[Row]) -> DataFrame:
    return create_local_df(spark, chain(*file_groups), LISTING_SCHEMA)


def diff_listings(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare two listings and classify each snapshot file as new, removed, rewritten or unchanged."""
    before_df = previous_df.selectExpr(
        "path", "size_bytes AS previous_bytes", "modified_at AS previous_time"
    )
    after_df = current_df.selectExpr(
        "path", "size_bytes AS current_bytes", "modified_at AS current_time"
    )
    return filter_snapshot_files(before_df.join(after_df, "path", "full")).selectExpr(
        "path",
        "entity",
        """CASE WHEN previous_bytes IS NULL THEN 'new'
                WHEN current_bytes IS NULL THEN 'removed'
                WHEN previous_bytes = current_bytes AND previous_time = current_time THEN 'unchanged'
                ELSE 'rewritten' END AS change""",
        "previous_bytes",
        "current_bytes",
    )


def file_changes(
    processed_df: DataFrame, files_by_entity: Mapping[str, Sequence[Row]]
) -> dict[str, str]:
    """Map the path of each new, rewritten or removed file to its change type."""
    diff_df = diff_listings(
        processed_df,
        create_listing_df(processed_df.sparkSession, *files_by_entity.values()),
    )
    return dict(
        diff_df.filter("change != 'unchanged'").select("path", "change").collect()
    )
