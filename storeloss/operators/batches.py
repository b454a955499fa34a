"""Matrix operations on a DataFrame's Arrow batches, combined by tree aggregation."""

from collections.abc import Callable, Hashable, Iterable
from functools import reduce
from math import ceil, log
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from storeloss.session import ship_package

Summaries = Iterable[tuple[Hashable, Any]]

# Each time the task count grows by this factor, treeAggregate adds a level and therefore a shuffle.
REDUCE_FAN_IN = 64


def aggregate_batches(
    df: DataFrame, summarize_batch: Callable[[pa.RecordBatch], Summaries]
) -> dict:
    """Apply ``summarize_batch`` to each record batch and sum the partial aggregates by key."""
    return sum_by_key(to_record_batches(df).flatMap(summarize_batch))


def to_record_batches(df: DataFrame) -> RDD:
    """Convert ``df`` to an RDD of non-empty Arrow record batches."""

    # Pass each batch to the RDD as one Arrow IPC stream to avoid creating a Python object per value.
    def serialize_batches(batches):
        for batch in filter(len, batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"stream": [sink.getvalue().to_pybytes()]})

    ship_package(df.sparkSession)
    serialized_rdd = df.mapInArrow(serialize_batches, "stream binary").rdd
    return serialized_rdd.flatMap(lambda row: pa.ipc.open_stream(row.stream))


def sum_by_key(summaries: RDD) -> dict:
    """Sum an RDD of ``(key, summary)`` pairs into a dict of totals by key.

    A summary is any partial aggregate with an associative ``+`` whose size does not grow with the
    row count, such as an array of sums.
    """
    if not (num_partitions := summaries.getNumPartitions()):
        return {}
    return summaries.treeAggregate(
        {},
        _merge_summary,
        _merged,
        depth=max(1, ceil(log(num_partitions, REDUCE_FAN_IN))),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix; null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _merge_summary(totals: dict, pair: tuple[Hashable, Any]) -> dict:
    key, summary = pair
    totals[key] = totals[key] + summary if key in totals else summary
    return totals


def _merged(totals: dict, others: dict) -> dict:
    return reduce(_merge_summary, others.items(), totals)
