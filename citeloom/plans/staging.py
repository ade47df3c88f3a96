"""Parse input lines once and stage them for all downstream tables.

Decompression and parsing cost far more than any later step, so the parsed records are staged as
nested Parquet. Each table then scans only its own column of the staged data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from citeloom.model import Table
from citeloom.operators.joins import SkewJoin
from citeloom.operators.sizing import is_small_input, materialize_for_join
from citeloom.operators.versions import deduplicate_by_key
from citeloom.sources.files import ManagedFolder
from citeloom.sources.mirror import renumber_lines
from citeloom.sources.records import (
    SOURCE_POSITION_COLUMNS,
    RECORD,
    filter_valid_records,
    parse_for_tables,
    raise_on_bad_json,
    get_rejected_lines,
)
from citeloom.sources.scratch import save


class EntityStaging:
    """The parsed lines of one entity, staged in ``folder``.

    Set ``renumber`` for lines read directly from a mirror, whose line numbers start at an arbitrary
    offset in each file. With ``strict``, a line that is not a JSON object raises an error.
    """

    def __init__(
        self,
        lines: DataFrame,
        tables: Sequence[Table],
        folder: ManagedFolder,
        renumber: bool = False,
        strict: bool = False,
    ):
        parsed_df = parse_for_tables(lines, tables).withColumns(
            {
                "digest": xxhash64("line"),
                "line": expr(f"if(status = '{RECORD}', NULL, line)"),
            }
        )
        self._parsed = save(parsed_df, folder)
        self._folder = folder
        self._renumber = renumber
        if strict:
            raise_on_bad_json(self.rejected())

    def rejected(self) -> DataFrame:
        """Return the rejected lines for the quarantine table."""
        return get_rejected_lines(self._numbered)

    def origins(self) -> DataFrame:
        """Return each record's id and source position, with a hash of its raw line."""
        return filter_valid_records(self._numbered).select(
            "id", *SOURCE_POSITION_COLUMNS, "digest"
        )

    def records(self, dedup_policy: str | None = None) -> DataFrame:
        """Return all valid records, or only the first or latest per id if ``dedup_policy`` is set."""
        records_df = filter_valid_records(self._parsed)
        if dedup_policy is None:
            return records_df
        if is_small_input(records_df):
            return save(
                deduplicate_by_key(
                    records_df, ["id"], SOURCE_POSITION_COLUMNS, dedup_policy
                ),
                self._folder,
            )
        # Deduplicate only the ids and source positions to avoid shuffling wide records when few are superseded.
        positions_df = records_df.select("id", *SOURCE_POSITION_COLUMNS)
        superseded_df = positions_df.join(
            deduplicate_by_key(
                positions_df, ["id"], SOURCE_POSITION_COLUMNS, dedup_policy
            ),
            list(SOURCE_POSITION_COLUMNS),
            "left_anti",
        )
        return records_df.join(
            save(superseded_df.select(*SOURCE_POSITION_COLUMNS), self._folder),
            list(SOURCE_POSITION_COLUMNS),
            "left_anti",
        )

    def records_of(self, ids: DataFrame) -> DataFrame:
        """Materialize and return all records for the given distinct ids, with their actual line numbers."""
        return save(
            SkewJoin(self._parsed, "id").join(
                filter_valid_records(self._numbered), ids, "left_semi"
            ),
            self._folder,
        )

    def repeated_ids(self) -> DataFrame:
        return materialize_for_join(
            filter_valid_records(self._parsed)
            .groupBy("id")
            .count()
            .filter("count > 1")
            .select("id")
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        return renumber_lines(self._parsed) if self._renumber else self._parsed
