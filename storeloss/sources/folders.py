"""Utilities for directories and small files on the cluster's shared storage.

Paths are resolved with the Hadoop FileSystem API, so they may be local, HDFS or an object store.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_scoped_scratch_dirs: ContextVar[list] = ContextVar("scratch_folders")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may do without the setting.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storeloss-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, scoped: bool = True) -> str:
    """Create an empty directory for intermediate data and return its path.

    It is deleted when the application ends or, if ``scoped``, when the enclosing
    :func:`scratch_scope` exits.
    """
    scratch_dir = f"{get_checkpoint_root(spark)}/storeloss-scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if scoped:
        _scoped_scratch_dirs.get([]).append((file_system, path))
    return file_system.makeQualified(path).toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created within this context when it exits.

    Intended for streaming queries and sessions that run many jobs. DataFrames backed by those
    directories become invalid.
    """
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for file_system, path in scratch_dirs:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique job path under the checkpoint root."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_checkpoint_root(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the directory's entries, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, failing if ``target`` already exists."""
    file_system, path = _resolve_hadoop_path(spark, target)
    if file_system.exists(path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"Could not rename {source} to {target}.")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing without overwriting if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
