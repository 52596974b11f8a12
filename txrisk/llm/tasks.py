"""Helpers for running Arrow UDFs and partition functions in Python workers with bounded memory."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from txrisk.llm.arrays import (
    binary_array_to_matrix,
    chunk_by_size,
    find_run_starts,
    to_binary_array,
)
from txrisk.session import get_broadcast_threshold

Batches = Iterator[pa.RecordBatch]

# Text is processed in chunks small enough for the intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_FAN_IN = 32


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into chunks by the byte size of ``text``. Individual texts are never split."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_chunk_slices(batch["text"])
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: DataType | str
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks, as an Arrow UDF. Only that column is sent to Python."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_chunk_slices(texts)]
        )

    # Marking the UDF nondeterministic stops the optimiser from re-evaluating it for every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()("text")


def fields(**columns) -> pa.StructArray:
    return pa.record_batch(columns).to_struct_array()


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size fits the threshold. Runs a count and assumes fixed-width columns."""
    row_bytes = 16 + 8 * len(rows.columns)
    return (
        F.broadcast(rows)
        if rows.count() * row_bytes <= get_broadcast_threshold(rows.sparkSession)
        else rows
    )


def rebatch_by_group(batches: Batches, key: str, rows: int) -> Batches:
    """Rebatch input sorted by ``key`` into batches of about ``rows`` rows, without splitting a group."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_starts = find_run_starts(buffer[key].to_numpy())
        offset = 0
        while (next_group := np.searchsorted(group_starts, offset + rows)) < len(
            group_starts
        ):
            yield buffer[offset : group_starts[next_group]]
            offset = group_starts[next_group]
        buffer = buffer[offset:]
    if buffer:
        yield buffer


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    batch_rows: int,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_rows`` rows that hold whole groups, sorted by ``key``.

    Small groups are batched into one call to keep per-group overhead low. The caller must bound the group size.
    """

    def apply(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, key, batch_rows):
            yield from func(batch)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key, *sort_cols)
        .mapInArrow(apply, schema)
    )


def tree_sum_partitions(
    rows: DataFrame,
    partition_func: Callable[[Batches], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``partition_func`` yields for each partition.

    Uses tree aggregation, so neither a task nor the driver receives more than a few dozen partial sums.
    """

    def make_reducer(
        iter_vectors: Callable[[Batches], Iterable[np.ndarray]],
    ) -> Callable[[Batches], Batches]:
        def sum_partition(batches: Batches) -> Batches:
            total = sum(iter_vectors(batches), np.zeros(size))
            if total.any():
                yield pa.record_batch({"total": to_binary_array(total[None])})

        return sum_partition

    def iter_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterable[np.ndarray]:
        return (
            binary_array_to_matrix(batch["total"], np.float64).sum(axis=0)
            for batch in batches
            if len(batch)
        )

    sums_df = rows.mapInArrow(make_reducer(partition_func), "total binary")
    num_partitions = rows.rdd.getNumPartitions()
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        sums_df = sums_df.repartition(num_partitions).mapInArrow(
            make_reducer(iter_partial_sums), "total binary"
        )
    return sum(iter_partial_sums(sums_df.toArrow().to_batches()), np.zeros(size))
