"""Score the line items of upcoming visits as they are scheduled."""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeloss.columns import PLAN_ID, STORE, VISIT
from storeloss.models.segmented import SegmentModels
from storeloss.operators.inputs import build_planned_features
from storeloss.operators.joins import join_lookup
from storeloss.session import run_concurrently
from storeloss.sources.storage import materialize, write_table
from storeloss.streaming.sink import publish_batches

_TABLES = ("history", "figures", "segments")
_MAX_STORES_PER_FILTER = 500


@dataclass(frozen=True)
class PlannedLineScorer:
    """The lookup tables and models needed to score planned line items.

    They are saved together so a line item gets the same prediction regardless of arrival time.
    """

    history: DataFrame
    figures: DataFrame
    segments: DataFrame
    models: SegmentModels

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tables and models to a new directory, with the history sorted by store."""
        history_df = self.history.repartitionByRange(STORE, VISIT).sortWithinPartitions(
            STORE
        )
        scorer = replace(self, history=history_df)
        writes = [
            partial(write_table, getattr(scorer, name), f"{path}/{name}")
            for name in _TABLES
        ]
        run_concurrently(
            spark, [*writes, partial(self.models.save, spark, f"{path}/item_models")]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scorer written by :meth:`save`."""
        tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
        return cls(*tables, SegmentModels.load(spark, f"{path}/item_models"))

    def score(self, planned_df: DataFrame) -> DataFrame:
        """Return one row per raw planned line item, with a null ``predicted`` if it is unscorable.

        ``planned_df`` should already be materialized.
        """
        history_df = self.history_of(planned_df.select(STORE).dropna().distinct())
        scored_df = self.models.transform(
            build_planned_features(planned_df, history_df, self.figures, self.segments)
        )
        return scored_df.select(
            PLAN_ID, STORE, VISIT, self.models.segment, "scorable", "predicted"
        )

    def history_of(self, stores_df: DataFrame) -> DataFrame:
        """Return the stores' visit history, using predicate pushdown when there are few stores."""
        store_keys = [
            store for (store,) in stores_df.limit(_MAX_STORES_PER_FILTER + 1).collect()
        ]
        if len(store_keys) <= _MAX_STORES_PER_FILTER:
            return self.history.filter(F.col(STORE).isin(store_keys))
        return join_lookup(
            self.history, stores_df, [STORE], spread_by=VISIT, how="left_semi"
        )

    def score_stream(
        self,
        planned_df: DataFrame,
        table_path: str,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that scores raw planned line items and appends them to ``table_path``."""
        return publish_batches(
            planned_df,
            lambda batch_df, _: self.score(materialize(batch_df)),
            table_path,
            checkpoint_dir,
            trigger_interval,
        )
