"""Cross-validation and grid search over all segments at once.

MLlib's ``CrossValidator`` would run separate jobs for each segment, parameter combination and fold.
Here the fits share scans of the data, and each fold's score is computed from losses summed across
tasks.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from storeloss.models.metrics import R_SQUARED, Metric
from storeloss.models.segmented import (
    SegmentModels,
    as_learner,
    fit_per_segment,
    run_fits_in_batches,
)
from storeloss.models.training import Fit, Learner, TrainingSet
from storeloss.sources.local import create_local_df


class FoldScore(NamedTuple):
    """The row count and validation score for a held-out fold."""

    rows: int
    score: float


@dataclass(frozen=True)
class GridSearchResult:
    """Per-segment row count, mean score of each candidate, best candidate and refitted model.

    A score is None if training diverged.
    """

    sizes: dict[Hashable, int]
    scores: dict[Hashable, dict[Learner, float | None]]
    best: dict[Hashable, Learner]
    models: SegmentModels

    def report(
        self,
        spark: SparkSession,
        schema_prefix: str,
        get_params: Callable[[Learner], Sequence],
        score_col: str = "mean_r2",
    ) -> DataFrame:
        """Return one row per segment and candidate, ending in ``train_rows``, score and ``best``.

        ``schema_prefix`` is the DDL for the leading columns: the segment and ``get_params`` values.
        """
        rows = [
            (
                label,
                *get_params(learner),
                self.sizes[label],
                mean,
                learner == self.best[label],
            )
            for label, scores in self.scores.items()
            for learner, mean in scores.items()
        ]
        schema = f"{schema_prefix}, train_rows bigint, {score_col} double, best boolean"
        return create_local_df(spark, rows, schema)


class BestFamilyResult(NamedTuple):
    """A model family's best candidate for a segment. ``weight`` is the segment's share of rows."""

    segment: Hashable
    family: str
    settings: str
    train_rows: int
    weight: float
    mean_r2: float | None


def build_param_grid(base: Learner, **choices: Sequence) -> list[Learner]:
    """Return a copy of ``base`` for every combination of hyperparameter values."""
    return [
        replace(base, **dict(zip(choices, values)))
        for values in product(*choices.values())
    ]


def grid_search(
    data: TrainingSet, learners: Sequence[Learner], metric: Metric = R_SQUARED
) -> GridSearchResult:
    """Select each segment's best learner by cross-validation and refit it. Ties go to the first."""
    if not learners:
        raise ValueError("A grid search needs at least one setting.")
    scores = {
        label: {
            learner: mean_score(fold_scores)
            for learner, fold_scores in by_learner.items()
        }
        for label, by_learner in cross_validate(data, learners, metric).items()
    }
    best = {label: metric.best(by_learner) for label, by_learner in scores.items()}
    return GridSearchResult(
        dict(zip(data.labels, data.sizes)), scores, best, fit_per_segment(data, best)
    )


def select_best_per_family(
    data: TrainingSet, grids: Mapping[str, Sequence[Learner]]
) -> list[BestFamilyResult]:
    """Cross-validate all grids together and return each family's best candidate per segment."""
    cv_scores = cross_validate(data, list(chain(*grids.values())))
    results = []
    for (label, by_learner), size in zip(cv_scores.items(), data.sizes):
        weight = size / sum(data.sizes)
        for family, learners in grids.items():
            scores = {learner: mean_score(by_learner[learner]) for learner in learners}
            best = R_SQUARED.best(scores)
            results.append(
                BestFamilyResult(label, family, repr(best), size, weight, scores[best])
            )
    return results


def weighted_family_score(
    results: Sequence[BestFamilyResult], family: str
) -> float | None:
    """Return the weighted mean of a family's best scores, or None if empty or any is missing."""
    scores = [result.mean_r2 for result in results if result.family == family]
    weights = [result.weight for result in results if result.family == family]
    return fmean(scores, weights) if scores and None not in scores else None


def mean_score(fold_scores: Sequence[FoldScore]) -> float | None:
    """Return the unweighted mean of the fold scores, or None if it is not finite."""
    mean = float(np.mean([fold.score for fold in fold_scores]))
    return mean if np.isfinite(mean) else None


def cross_validate(
    data: TrainingSet, learners: Sequence[Learner], metric: Metric = R_SQUARED
) -> dict[Hashable, dict[Learner, list[FoldScore]]]:
    """Score each fold with a model trained on the other folds, per segment and learner.

    ``learners`` may include any ``pyspark.ml`` regressor.
    """
    if any(len(folds) < 2 for folds in data.targets):
        raise ValueError(
            "Every segment needs rows in at least two folds; see splits.with_folds."
        )
    wrapped = {candidate: as_learner(candidate) for candidate in learners}
    variants = {
        cls: cls.share_fits(
            [learner for learner in wrapped.values() if type(learner) is cls]
        )
        for cls in dict.fromkeys(map(type, wrapped.values()))
    }
    fits = [
        Fit(learner, segment, fold)
        for learner in chain(*variants.values())
        for segment, folds in enumerate(data.targets)
        for fold in folds
    ]
    losses = run_fits_in_batches(
        data,
        fits,
        lambda cls, batch: cls.held_out_losses(data, batch, variants[cls], metric.loss),
    )

    scores = defaultdict(list)
    for fit in fits:
        moments = data.targets[fit.segment][fit.held_out]
        for learner, total in zip(
            variants[type(fit.learner)][fit.learner], losses[fit].tolist()
        ):
            score = metric.score(
                total / moments.count, moments.scatter.item() / moments.count
            )
            scores[fit.segment, learner].append(FoldScore(moments.count, score))
    return {
        label: {
            candidate: scores[segment, learner]
            for candidate, learner in wrapped.items()
        }
        for segment, label in enumerate(data.labels)
    }
