"""Archive a mirror's raw lines as Parquet.

Unlike gzip files, the archive is splittable, and it retains the lines that the last sync deleted
or overwrote. It is used for audits and for replaying conversions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import col, lit

from citeloom.model import CATALOG_ENTITIES
from citeloom.operators.joins import rows_matching
from citeloom.plans.merge import replace_rows
from citeloom.session import run_concurrently
from citeloom.sources.corpus import Corpus
from citeloom.sources.listings import (
    create_listing_df,
    file_changes,
    collect_files_by_entity,
)
from citeloom.sources.literals import create_local_df
from citeloom.sources.mirror import Mirror, renumber_lines
from citeloom.sources.scratch import save, scratch_folder
from citeloom.sources.versions import (
    archive_metadata_key,
    fingerprint,
    source_metadata_key,
)
from citeloom.sources.warehouse import Warehouse


def archive_mirror(mirror: Mirror, warehouse: Warehouse) -> None:
    """Incrementally sync the line archive with the mirror, reading only new and rewritten files."""
    spark = warehouse.spark
    archive = Corpus(spark, warehouse.root) if "snapshot_files" in warehouse else None
    previous_df = archive.listing("current") if archive else create_listing_df(spark)
    files_by_entity = collect_files_by_entity(mirror.listing())
    changes = file_changes(previous_df, files_by_entity)
    if archive and not changes:
        return
    current_df = create_listing_df(spark, *files_by_entity.values())
    listings_df = previous_df.withColumn("listing", lit("previous")).union(
        current_df.withColumn("listing", lit("current"))
    )
    stale_paths_df = create_local_df(
        spark,
        [(path,) for path, change in changes.items() if change != "new"],
        "path string",
    )

    with scratch_folder(spark, "lines") as folder, warehouse.draft() as draft:
        paths_to_read = [
            path for path, change in changes.items() if change != "removed"
        ]
        new_lines_df = renumber_lines(save(mirror.lines(paths_to_read), folder))
        retired_lines_df = (
            rows_matching(archive.lines(), "path", stale_paths_df)
            if archive
            else new_lines_df.limit(0)
        )
        for entity, files in files_by_entity.items():
            if fingerprint(files) != warehouse.notes.get(archive_metadata_key(entity)):
                draft.notes[archive_metadata_key(entity)] = draft.notes[
                    source_metadata_key(entity)
                ] = fingerprint(files)
        is_catalog = col("entity").isin(*CATALOG_ENTITIES)
        run_concurrently(
            spark,
            [
                partial(
                    replace_rows,
                    draft,
                    "snapshot_lines",
                    stale_paths_df,
                    new_lines_df.filter(~is_catalog).drop("entity"),
                ),
                partial(
                    replace_rows,
                    draft,
                    "catalog_lines",
                    stale_paths_df,
                    new_lines_df.filter(is_catalog).drop("entity"),
                ),
                partial(draft.write, "retired_lines", retired_lines_df.drop("entity")),
                partial(draft.write, "snapshot_files", listings_df),
            ],
        )
