"""SparkSession creation and session-level utilities."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from importlib import resources
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from storeloss.sources import folders

T = TypeVar("T")

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def build_session(app_name: str = "storeloss", **overrides: str) -> SparkSession:
    """Get or create a session tuned for these jobs. None of the settings affect job results."""
    default_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=default_conf | overrides)
        .getOrCreate()
    )


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``; for a materialized table, its file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 10
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and scratch scope.
    """
    targets = (inheritable_thread_target(spark)(action) for action in actions)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers so executors do not need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId not in _shipped_app_ids:
            scratch_dir = folders.create_scratch_dir(spark, scoped=False)
            archive_path = f"{scratch_dir}/{__package__}-{uuid.uuid4().hex}.zip"
            folders.write_bytes(spark, archive_path, _zip_sources())
            sc.addPyFile(archive_path)
            _shipped_app_ids.add(sc.applicationId)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
