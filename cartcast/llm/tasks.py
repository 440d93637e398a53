"""Helpers for running Python functions on size-limited slices of Arrow batches and cleaning up shuffle files."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cartcast.sources.scratch import checkpoint

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23
SLICE_BYTES = 2**17


def iter_slices(
    columns: Sequence[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[Sequence[pa.Array]]:
    """Yield consecutive row slices of ``columns``, each at most ``max_bytes`` unless it is a single row."""
    n_rows = len(columns[0])
    n_slices = min(n_rows, sum(column.nbytes for column in columns) // max_bytes + 1)
    if n_slices > 1:
        for start, end in pairwise(n_rows * i // n_slices for i in range(n_slices + 1)):
            yield from iter_slices([column[start:end] for column in columns], max_bytes)
    elif n_rows:
        yield columns


def slice_udf(
    func: Callable[..., Any], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF from ``func``, which maps a slice's Arrow arrays to a list or array of ``return_type`` values."""
    _limit_arrow_batch_size(SparkSession.active())
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*batch_slice), arrow_type)
            for batch_slice in iter_slices(columns, max_bytes)
        ]
        release_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, sql_type)


def streaming_slice_udf(
    func: Callable[..., Any], return_type: str, max_bytes: int
) -> Callable[..., Column]:
    """Create a ``slice_udf`` variant that yields one slice's result at a time, for output much larger than its input.

    These UDFs share a Python worker only if each takes the previous one's result as its sole input.
    """
    _limit_arrow_batch_size(SparkSession.active())
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(
                batch if isinstance(batch, tuple) else [batch], max_bytes
            ):
                yield pa.array(func(*batch_slice), arrow_type)
            release_memory()

    return F.arrow_udf(process_batches, sql_type)


def row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create a ``slice_udf`` that calls ``func`` with each row's Python values."""
    return slice_udf(
        lambda *columns: list(map(func, *(column.to_pylist() for column in columns))),
        return_type,
    )


def map_slices(
    df: DataFrame,
    func: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
    max_bytes: int,
) -> DataFrame:
    """Apply ``func`` to the columns of each slice of ``df`` and return its record batches as a DataFrame."""
    _limit_arrow_batch_size(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch.columns, max_bytes):
                yield from func(*batch_slice)
            release_memory()

    return df.mapInArrow(process_batches, schema)


def materialize_and_clean_shuffle(df: DataFrame, is_result: bool = False) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files without waiting for garbage collection."""
    checkpointed = checkpoint(df, is_result)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless it is already configured.

    Spark's default suits short rows, and both the JVM and Python hold several off-heap copies of each batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Return unused memory to the OS. Otherwise the process would stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
