"""Running array code on Arrow batches, cut into chunks small enough to bound a Python worker's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.llm.arrays import change_mask, list_lengths, lengths_to_offsets

# The arrays made from a chunk take some tens of times its size.
CHUNK_BYTES = 1 << 20

# Takes the rows of a chunk and gives columns by name.
ChunkFunction = Callable[[pa.RecordBatch], Mapping[str, object]]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices with about ``size`` bytes, or numbers, in the first column. A row is never cut."""
    for batch in batches:
        starts = np.flatnonzero(
            change_mask(lengths_to_offsets(_row_sizes(batch.column(0)))[:-1] // size)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def map_rows(function: ChunkFunction, schema: str, *inputs: Column | str) -> Column:
    """A struct column from a function that gives one row for each row of ``inputs``."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(map(pa.RecordBatch.from_struct_array, structs)):
            yield _to_record_batch(function(chunk), arrow_schema).to_struct_array()

    # The mark keeps the optimizer from running the function a second time for a filter on its result.
    return arrow_udf(run, fields).asNondeterministic()(struct(*inputs))


def map_chunks(
    rows: DataFrame, function: ChunkFunction, schema: str, chunk_size: int = CHUNK_BYTES
) -> DataFrame:
    """The rows of a function that gives any number of them for each chunk."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches):
        for chunk in iter_chunks(batches, chunk_size):
            yield _to_record_batch(function(chunk), arrow_schema)

    return rows.mapInArrow(run, fields)


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.ones(len(column), np.int64)
    return (
        list_lengths(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column).fill_null(0).to_numpy()
    )


def _to_record_batch(
    columns: Mapping[str, object], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )
