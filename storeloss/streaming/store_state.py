"""Maintain the losses for each store's two latest visits from a stream of count lines.

A store's state holds its total line count, plus a loss sum and line count for each of its two
latest visits. An evicted visit can never re-enter the top two, so merging this state with a
micro-batch is equivalent to a full recompute, even with arbitrarily late data.

State is kept in the output table rather than Spark's state store, which would send all of a batch's
lines for one address through a single task. Here they are aggregated per visit before any shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeloss.columns import STORE, VALUE_RATE, VISIT
from storeloss.operators.cleaning import clean_lines
from storeloss.operators.history import top_n_per_key
from storeloss.sources.storage import read_all_versions, materialize, list_versions
from storeloss.streaming.sink import publish_batches

_STATE_SCHEMA = (
    f"{STORE} string, row_count bigint, "
    f"latest array<struct<{VISIT}: timestamp_ntz, loss: double, lines: bigint>>"
)


@dataclass(frozen=True)
class StoreStateTable:
    """A versioned upsert table where each version holds the stores changed by one micro-batch.

    Every ``compact_every``-th version is a full snapshot, and reads start from the latest snapshot.
    """

    path: str
    compact_every: int = 16

    def maintain(
        self, raw_lines: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts store state from raw count lines."""
        return publish_batches(
            clean_lines(raw_lines), self._upserts, self.path, checkpoint, interval
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each store's ``row_count``, its two latest visits and their mean losses."""
        return self._state(spark).selectExpr(
            STORE,
            "row_count",
            f"latest[0].{VISIT} AS last_visit",
            f"get(latest, 1).{VISIT} AS previous_visit",
            "latest[0].loss / latest[0].lines AS lag1",
            "get(latest, 1).loss / get(latest, 1).lines AS lag2",
        )

    def _state(self, spark: SparkSession) -> DataFrame:
        latest_version = max(list_versions(spark, self.path), default=0)
        snapshot_version = latest_version - latest_version % self.compact_every
        df = read_all_versions(
            spark, self.path, f"{_STATE_SCHEMA}, version int", since=snapshot_version
        )
        if latest_version > snapshot_version:
            df = top_n_per_key(df, [STORE], [F.desc("version")], 1, "_age")
        return df.drop("version", "_age")

    def _upserts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated state for the stores in a batch, or for all stores when compacting."""
        visits = batch_df.groupBy(STORE, VISIT)
        visits = materialize(
            visits.agg(F.sum(VALUE_RATE).alias("loss"), F.count("*").alias("lines"))
        )
        row_counts = visits.groupBy(STORE).agg(F.sum("lines").alias("row_count"))
        latest_visits = top_n_per_key(visits, [STORE], [F.desc(VISIT)], 2, "_age")
        latest_visits = latest_visits.select(
            STORE, F.array(F.struct(VISIT, "loss", "lines")).alias("latest")
        )

        existing_state = self._state(batch_df.sparkSession)
        if batch_id % self.compact_every:
            existing_state = existing_state.join(row_counts, STORE, "left_semi")
        combined = existing_state.unionByName(row_counts, True).unionByName(
            latest_visits, True
        )
        # Collects at most four visits per store: two from existing state and two from the batch.
        merged = combined.groupBy(STORE).agg(
            F.sum("row_count").alias("row_count"),
            F.flatten(F.collect_list("latest")).alias("seen"),
        )
        return merged.select(
            STORE, "row_count", _latest_two_visits(F.col("seen")).alias("latest")
        )


def _latest_two_visits(visits: Column) -> Column:
    """Return the two latest visits in an array, merging partial aggregates for the same visit."""

    def aggregate_visit(date: Column) -> Column:
        partials = F.filter(visits, lambda visit: visit[VISIT] == date)
        loss_sum = F.aggregate(partials["loss"], F.lit(0.0), lambda acc, x: acc + x)
        line_count = F.aggregate(
            partials["lines"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return F.struct(
            date.alias(VISIT), loss_sum.alias("loss"), line_count.alias("lines")
        )

    dates = F.sort_array(F.array_distinct(visits[VISIT]), asc=False)
    return F.transform(F.slice(dates, 1, 2), aggregate_visit)
