"""Targets and features for the item loss and store loss prediction tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloss.columns import (
    ACCOUNT_SHARES,
    FORECAST_LAGS,
    FORECAST_NUMERIC_FEATURES,
    ITEM_CATEGORICAL_FEATURES,
    ITEM_LAGS,
    ITEM_NUMERIC_FEATURES,
    ROW_ID,
    STORE,
    UNIT_RATE,
    VALUE_RATE,
    VISIT,
)
from storeloss.models.features import FeatureSpace
from storeloss.models.metrics import R_SQUARED, Metric
from storeloss.models.segmented import Learners, SegmentModels, fit_per_segment
from storeloss.models.training import Learner, TrainingSet, compute_segment_stats
from storeloss.models.tuning import GridSearchResult, grid_search
from storeloss.operators.batches import aggregate_batches
from storeloss.operators.moments import Moments
from storeloss.operators.splits import with_folds
from storeloss.session import run_concurrently

TUNING_FOLDS = 3


@dataclass(frozen=True)
class Task:
    """A prediction task: target, naive baseline (last visit's value), features and sort keys."""

    target: str
    naive: str
    measures: tuple[str, ...]
    categoricals: tuple[str, ...]
    keys: tuple[str, ...]

    def measures_only(self) -> Self:
        """Return a copy of the task without categorical features."""
        return replace(self, categoricals=())

    def fit(self, df: DataFrame, segment: str, learners: Learners) -> SegmentModels:
        """Fit scaling, category levels and per-segment models on all of the materialized ``df``."""
        with self._training_set(df, segment, lambda: df) as data:
            return fit_per_segment(data, learners)

    def tune(
        self,
        df: DataFrame,
        segment: str,
        learners: Sequence[Learner],
        metric: Metric = R_SQUARED,
    ) -> GridSearchResult:
        """Like :meth:`fit`, but select each segment's learner by three-fold cross-validation."""
        with self.folded(df, segment) as data:
            return grid_search(data, learners, metric)

    def folded(
        self,
        df: DataFrame,
        segment: str | None,
        num_folds: int = TUNING_FOLDS,
        min_fold_rows: int = 2,
    ) -> TrainingSet:
        """Split the materialized ``df`` into contiguous folds ordered by key.

        R squared requires at least two rows per fold.
        """
        return self._training_set(
            df,
            segment,
            lambda: with_folds(df, num_folds, self.keys, segment, min_fold_rows),
        )

    def score(self, df: DataFrame, models: SegmentModels) -> DataFrame:
        """Add the ``actual``, ``naive`` and ``predicted`` columns."""
        labeled_df = df.withColumns(
            {"actual": F.col(self.target), "naive": F.col(self.naive)}
        )
        return models.transform(labeled_df)

    def evaluate(self, df: DataFrame, models: SegmentModels, metric: Metric) -> dict:
        """Compute the metric per segment over rows with a non-null prediction."""
        scored_df = self.score(df, models).filter("predicted IS NOT NULL")
        labels, loss = list(models.models), metric.loss

        def moments_by_segment(batch):
            indices, predicted, actual = (column.to_numpy() for column in batch.columns)
            values = np.column_stack([loss(predicted, actual), actual])
            return (
                (labels[i], Moments.of(values[indices == i]))
                for i in np.unique(indices)
            )

        moments = aggregate_batches(
            scored_df.select(models.model_number(), "predicted", "actual"),
            moments_by_segment,
        )
        return {
            k: metric.score(m.mean[0], m.scatter[1, 1] / m.count)
            for k, m in moments.items()
        }

    def _training_set(
        self, df: DataFrame, segment: str | None, prepare: Callable[[], DataFrame]
    ) -> TrainingSet:
        def prepare_with_stats():
            prepared_df = prepare()
            return prepared_df, compute_segment_stats(prepared_df, self.target, segment)

        space, (prepared_df, segment_stats) = run_concurrently(
            df.sparkSession,
            [
                lambda: FeatureSpace.fit(df, self.measures, self.categoricals),
                prepare_with_stats,
            ],
        )
        return TrainingSet(
            prepared_df, space, self.target, segment, self.keys, segment_stats
        )


# Predict an item's daily unit loss before the rep counts it.
ITEM_LOSS = Task(
    UNIT_RATE, ITEM_LAGS[0], ITEM_NUMERIC_FEATURES, ITEM_CATEGORICAL_FEATURES, (ROW_ID,)
)

# Forecast a store's average daily dollar loss per item from features known months in advance.
STORE_LOSS = Task(
    VALUE_RATE,
    FORECAST_LAGS[0],
    FORECAST_NUMERIC_FEATURES,
    (ACCOUNT_SHARES,),
    (STORE, VISIT),
)
