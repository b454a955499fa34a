"""Storage for intermediate, result and versioned tables.

Output from earlier runs is never overwritten or deleted. A table is replaced by publishing a
new version alongside the old one.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storeloss.sources import folders
from storeloss.sources.local import create_local_df

_VERSION_PREFIX = "version="


def write_table(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``frame`` as Parquet to ``path``, which must not exist, and return the written table."""
    frame.write.partitionBy(*partition_by).parquet(path)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return written_df.select(*frame.columns) if partition_by else written_df


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, to avoid recomputing it on reuse.

    The written table survives executor loss, allows column pruning, and gives the optimizer
    accurate size statistics for choosing join strategies.
    """
    return write_table(frame, f"{folders.create_scratch_dir(frame.sparkSession)}/rows")


def list_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Return the published versions of a table, oldest first."""
    names = folders.list_dir(spark, table_path)
    return sorted(
        int(name.removeprefix(_VERSION_PREFIX))
        for name in names
        if name.startswith(_VERSION_PREFIX)
    )


def version_path(table_path: str, version: int) -> str:
    """Return the partition directory of one version.

    Reading ``table_path`` itself returns all versions, with a ``version`` partition column.
    """
    return f"{table_path}/{_VERSION_PREFIX}{version}"


@contextmanager
def written_whole(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging directory that readers ignore, and rename it to ``target`` on success.

    On file systems with atomic renames, ``target`` is either complete or absent.
    """
    staging_dir = f"{target.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
    yield staging_dir
    folders.rename(spark, staging_dir, target)


def publish(frame: DataFrame, table_path: str, version: int | None = None) -> None:
    """Publish ``frame`` as the given version of a table, defaulting to the next version."""
    spark = frame.sparkSession
    if version is None:
        version = max(list_versions(spark, table_path), default=-1) + 1
    with written_whole(spark, version_path(table_path, version)) as staging_dir:
        frame.write.parquet(staging_dir)


def read_all_versions(
    spark: SparkSession, table_path: str, schema: str, since: int = 0
) -> DataFrame:
    """Read all versions from ``since`` onward. ``schema`` may include a ``version int`` column."""
    paths = [
        version_path(table_path, version)
        for version in list_versions(spark, table_path)
        if version >= since
    ]
    if not paths:
        return create_local_df(spark, [], schema)
    df = spark.read.schema(schema).option("basePath", table_path).parquet(*paths)
    return df.select(*StructType.fromDDL(schema).names)


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest version of a table."""
    versions = list_versions(spark, table_path)
    if not versions:
        raise FileNotFoundError(f"No version of {table_path} has been published.")
    return spark.read.parquet(version_path(table_path, versions[-1]))


def load_or_compute(
    spark: SparkSession,
    table_path: str,
    compute: Callable[[], DataFrame],
    reuse: bool = True,
) -> DataFrame:
    """Load the table if it exists and ``reuse`` is set; otherwise compute and publish it.

    An existing table that cannot be read raises an error instead of being recomputed.
    """
    if not (reuse and list_versions(spark, table_path)):
        publish(compute(), table_path)
    return read_latest(spark, table_path)
