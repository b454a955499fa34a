"""DataFrame utilities shared by multiple operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.llm.arrays import run_start_mask
from storeloss.session import ship_package, get_shuffle_partitions
from storeloss.sources import folders

Batches = Iterable[pa.RecordBatch]

_NULL_ID_SENTINEL = 2**63 - 1
_BATCH_BYTES = 1 << 20
_BATCH_OVERHEAD = 1 << 10
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, aliased as ``text``."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias("text")


def row_key(id_column: str | Column, content_column: str | Column) -> Column:
    """Build a key that identifies and sorts rows by id (nulls last), then by content hash."""
    id_value = F.coalesce(id_column, F.lit(_NULL_ID_SENTINEL)).cast("long")
    return F.struct(
        id_value.alias("id"), F.xxhash64(content_column).alias("hash")
    ).alias("key")


def id_from_key(key_column: str) -> Column:
    """Extract the original id from a :func:`row_key`."""
    return F.nullif(F.col(key_column)["id"], F.lit(_NULL_ID_SENTINEL))


def row_struct() -> Column:
    """Pack all columns into a single ``row`` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def materialize(
    df: DataFrame, output_dir: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, letting Spark clean up its shuffle files.

    The result survives executor loss, and local disks hold only one step's shuffle data at a time.
    """
    spark = df.sparkSession
    path = f"{output_dir or folders.create_scratch_dir(spark)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = folders.create_scratch_dir(df.sparkSession)
        with folders.scratch_scope():
            return materialize(operator(df, *args, **kwargs), output_dir)

    return wrapper


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``, coalescing small output batches."""

    @wraps(func)
    def coalesce_batches(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for batch in func(batches):
            buffer.append(batch)
            buffered_bytes += batch.get_total_buffer_size() + _BATCH_OVERHEAD
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    ship_package(df.sparkSession)
    return df.mapInArrow(coalesce_batches, schema)


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], *sort_columns: str
) -> DataFrame:
    """Repartition and sort ``df`` so rows with the same key are contiguous in one partition."""
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, *sort_columns)


def iter_key_runs(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split each batch where its numeric ``keys`` change, yielding (key values, rows) pairs."""
    for batch in batches:
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(batch)]
        ):
            yield tuple(column[start] for column in columns), batch.slice(
                start, end - start
            )


def iter_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield each group in the output of :func:`cluster_by_keys`. Callers must bound group size.

    Per-group overhead is far lower than ``applyInArrow``, which matters when most have two rows.
    """
    for key_values, runs in groupby(iter_key_runs(batches, keys), itemgetter(0)):
        yield key_values, pa.concat_batches([batch for _, batch in runs])
