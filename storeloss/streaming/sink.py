"""An exactly-once streaming sink backed by plain files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from storeloss.sources import folders
from storeloss.sources.storage import publish, version_path


def publish_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame],
    table: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply ``transform`` to micro-batch N and publish the result as version N of ``table``.

    After a failure, Spark replays the last batch with the same rows and batch ID. Writes are
    idempotent: a batch whose version already exists is skipped, so no rows are lost or duplicated.
    The table must always be used with the same checkpoint.

    The query runs every ``trigger_interval``, such as '5 minutes'. If unset, it processes the
    available files and stops.
    """
    spark = stream.sparkSession
    if folders.exists(spark, version_path(table, 0)) and not folders.exists(
        spark, checkpoint_dir
    ):
        raise ValueError(
            f"{table} was written from another checkpoint than {checkpoint_dir}."
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not folders.exists(spark, version_path(table, batch_id)):
            with folders.scratch_scope():
                publish(transform(batch_df, batch_id), table, batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger_options).start()
