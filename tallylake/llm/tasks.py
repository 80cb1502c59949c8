"""Run NumPy code on text inside Spark tasks, slicing Arrow batches to bound memory usage."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
SLICE_ROWS = 2048

_VECTOR_BLOCK_SIZE = 1 << 15
_TASKS_PER_GROUP = 256


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about `SLICE_BYTES`. Texts are never split, so a long one can exceed that size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + SLICE_BYTES // SLICE_ROWS
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `text_slices` to its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to each slice of `df`, which needs a `text` column. It returns any number of rows as a dict of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(func(batch), arrow_schema)
            for batch in slice_batches(batches)
        )

    return df.mapInArrow(map_partition, schema)


def make_text_udf(func: Callable[..., dict], schema: str) -> Callable[..., Column]:
    """Create a struct-returning Arrow UDF whose first argument is a text column. Columns not passed stay in the JVM."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_to_slices(*inputs: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in inputs))
            for row_slice in text_slices(inputs[0])
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark as nondeterministic so the optimizer doesn't evaluate the UDF again for a filter on its result.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_column = "_" * max(map(len, df.columns)) + "fields"
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def sum_over_tasks(
    df: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Sum the vectors of length `size` that the tasks compute from their slices of `df`.

    Uses a block-wise tree aggregation, first within groups of tasks, so the driver receives one vector
    regardless of the task count. The summation order is fixed to make floating-point rounding deterministic.
    """
    schema = "block int, numbers binary"

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(slice_batches(batches)).astype(dtype, copy=False)
        for start in range(0, size, _VECTOR_BLOCK_SIZE):
            if vector[start : start + _VECTOR_BLOCK_SIZE].any():
                yield pa.record_batch(
                    _serialize_block(start, vector[start : start + _VECTOR_BLOCK_SIZE])
                )

    def sum_blocks(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(block_bytes.as_buffer(), dtype)
            for block_bytes in group["numbers"].sort()
        )
        return pa.table(_serialize_block(group["block"][0].as_py(), total))

    partial_sums = df.mapInArrow(emit_blocks, schema).withColumn(
        "team", F.floor(F.spark_partition_id() / _TASKS_PER_GROUP)
    )
    totals = (
        partial_sums.groupBy("block", "team")
        .applyInArrow(sum_blocks, schema)
        .groupBy("block")
        .applyInArrow(sum_blocks, schema)
    )
    result = np.zeros(size, dtype)
    for start, block_bytes in totals.collect():
        result[start : start + _VECTOR_BLOCK_SIZE] = np.frombuffer(block_bytes, dtype)
    return result


def _serialize_block(start: int, values: np.ndarray) -> dict:
    return {
        "block": pa.array([start], pa.int32()),
        "numbers": pa.array([values.tobytes()]),
    }
