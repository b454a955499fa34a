"""Per-segment training of ``pyspark.ml`` regressors.

An MLlib model can only transform a DataFrame, so tree and linear models are converted to NumPy
arrays, which can also be used in recursive forecasts.

``pyspark.ml`` is imported lazily because Python workers also load this module and do not need it.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from math import ceil
from typing import TYPE_CHECKING, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.models.linear import LinearModel
from storeloss.models.metrics import Loss
from storeloss.models.training import (
    Block,
    Fit,
    Learner,
    Model,
    TrainingSet,
    sum_losses,
)
from storeloss.models.trees import LEAF, Trees
from storeloss.session import run_concurrently, get_shuffle_partitions
from storeloss.sources import folders

if TYPE_CHECKING:
    from pyspark.ml import Estimator, Transformer

_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "labelCol": "target",
    "predictionCol": "predicted",
}

# Each level of each tree triggers an all-to-all shuffle. Beyond a small number, extra partitions
# only help if each has enough rows to offset the shuffle overhead.
_FEW_TASKS = 12
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True, eq=False)
class Regressor(Learner):
    """A learner that wraps any ``pyspark.ml`` regressor. Its column params are ignored."""

    estimator: "Estimator"

    @classmethod
    def grid(cls, estimator: "Estimator", **param_grid: Sequence) -> list[Self]:
        """Return a learner for each combination of values in the parameter grid."""
        params = [estimator.getParam(name) for name in param_grid]
        return [
            cls(estimator.copy(dict(zip(params, v))))
            for v in product(*param_grid.values())
        ]

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> dict[Fit, Model]:
        return fit_with_mllib(data, {fit: fit.learner.estimator for fit in fits})

    @classmethod
    def share_fits(cls, learners: Sequence[Self]) -> dict[Self, list[Self]]:
        """Map each learner that must be fitted to the learners that can reuse its model.

        Decision trees that differ only in ``maxDepth`` are derived by truncating the deepest one.
        """
        from pyspark.ml.regression import DecisionTreeRegressor

        variants, trees_by_params = {}, defaultdict(list)
        for learner in learners:
            if type(learner.estimator) is DecisionTreeRegressor:
                params = {
                    p.name: value
                    for p, value in learner.estimator.extractParamMap().items()
                }
                trees_by_params[
                    frozenset((params | {"maxDepth": None}).items())
                ].append(learner)
            else:
                variants[learner] = [learner]
        for trees in trees_by_params.values():
            variants[max(trees, key=lambda tree: tree.estimator.getMaxDepth())] = trees
        return variants

    @classmethod
    def held_out_losses(
        cls, data: TrainingSet, fits: Sequence[Fit], variants: Mapping, loss: Loss
    ) -> dict[Fit, np.ndarray]:
        def fit_and_predict(fit_index: int, fit: Fit) -> DataFrame:
            holdout_df = _get_segment_vectors(data, fit.segment).filter(
                f"fold = {fit.held_out}"
            )
            scored_df = _fitted(data, fit, fit.learner.estimator).transform(holdout_df)
            return scored_df.selectExpr(
                f"{fit_index} AS fit", "array(predicted) AS predicted", "target"
            )

        losses = {}
        if shared_fits := [fit for fit in fits if len(variants[fit.learner]) > 1]:
            losses |= _losses_by_depth(
                data, cls.fit_all(data, shared_fits), variants, loss
            )
        if standalone_fits := [fit for fit in fits if fit not in shared_fits]:
            scored_dfs = run_concurrently(
                data.spark,
                [partial(fit_and_predict, *p) for p in enumerate(standalone_fits)],
            )
            losses |= sum_losses(
                reduce(DataFrame.union, scored_dfs), standalone_fits, loss
            )
        return losses

    def __repr__(self) -> str:
        explicit_params = filter(self.estimator.isSet, self.estimator.params)
        settings = ", ".join(
            f"{p.name}={self.estimator.getOrDefault(p)!r}" for p in explicit_params
        )
        return f"{type(self.estimator).__name__}({settings})"


@dataclass(frozen=True, eq=False)
class FittedRegressor:
    """A wrapper for a fitted MLlib model that has no NumPy representation."""

    model: "Transformer"

    def transform(self, rows: DataFrame, features: Column) -> DataFrame:
        """Add a ``predicted`` column. The ``features`` array must have no missing values."""
        return self.model.transform(_with_vector(rows, features)).drop("_vector")

    def save(self, path: str) -> None:
        """Save the model in MLlib's native format."""
        from pyspark.ml import PipelineModel

        PipelineModel([self.model]).save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        from pyspark.ml import PipelineModel

        return cls(PipelineModel.load(path).stages[0])


def make_tree_ensemble(name: str, **params) -> "Estimator":
    """Create a tree ensemble estimator from its class name in ``pyspark.ml.regression``."""
    from pyspark.ml import regression

    return getattr(regression, name)(maxBins=64, **params)


def fit_with_mllib(
    data: TrainingSet, estimators: Mapping[Fit, "Estimator"]
) -> dict[Fit, Model]:
    """Fit the estimators concurrently, each on all of its training rows."""

    def fit_and_convert(fit: Fit) -> Model:
        return _convert_mllib_model(data.spark, _fitted(data, fit, estimators[fit]))

    return dict(
        zip(
            estimators,
            run_concurrently(
                data.spark, [partial(fit_and_convert, f) for f in estimators]
            ),
        )
    )


def _losses_by_depth(
    data: TrainingSet, trees: Mapping[Fit, Trees], variants: Mapping, loss: Loss
) -> dict[Fit, np.ndarray]:
    """Compute held-out losses in one scan, truncating each tree to its variants' depths."""
    # Tasks identify a fit by index, because its JVM-backed estimator cannot be serialised.
    fits = list(trees)
    trees_by_fold = defaultdict(list)
    for fit_index, fit in enumerate(fits):
        depths = [variant.estimator.getMaxDepth() for variant in variants[fit.learner]]
        trees_by_fold[fit.segment, fit.held_out].append((fit_index, trees[fit], depths))
    broadcast_trees = data.spark.sparkContext.broadcast(dict(trees_by_fold))

    def score_block(segment: int, fold: int, rows: Block):
        for fit_index, tree, depths in broadcast_trees.value.get((segment, fold), []):
            (leaves,) = tree.leaves(rows.features)
            # In MLlib, depth 0 means a root node with no splits.
            values_by_depth = (
                tree.values_under(tree.splits_within(d, 0) & (d > 0)) for d in depths
            )
            yield fit_index, np.array(
                [loss(v[leaves], rows.target).sum() for v in values_by_depth]
            )

    losses = data.scan(score_block)
    broadcast_trees.destroy()
    return {fits[fit_index]: total for fit_index, total in losses.items()}


def _fitted(data: TrainingSet, fit: Fit, estimator: "Estimator") -> "Transformer":
    # Gradient boosting needs a checkpoint directory to truncate its growing lineage.
    if not data.spark.sparkContext.getCheckpointDir():
        data.spark.sparkContext.setCheckpointDir(
            folders.get_checkpoint_root(data.spark)
        )
    column_params = {
        estimator.getParam(name): column for name, column in _COLUMN_PARAMS.items()
    }
    with data.room_for(fit):
        return estimator.fit(
            fit.select(_get_segment_vectors(data, fit.segment)), column_params
        )


def _get_segment_vectors(data: TrainingSet, segment: int) -> DataFrame:
    """Return a segment's rows in deterministic order, as MLlib sampling depends on partitioning."""

    def build_vectors() -> DataFrame:
        max_partitions = max(_FEW_TASKS, ceil(data.sizes[segment] / _ROWS_PER_TASK))
        num_partitions = min(
            data.block_counts[segment],
            get_shuffle_partitions(data.spark),
            max_partitions,
        )
        segment_df = data.in_draw_order(segment, num_partitions)
        return _with_vector(segment_df, F.col("features")).drop("features")

    return data.cached(f"vectors of {segment}", build_vectors)


def _with_vector(rows: DataFrame, features: Column) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return rows.withColumn("_vector", array_to_vector(features))


def _convert_mllib_model(
    spark: SparkSession, model: "Transformer"
) -> Model | FittedRegressor:
    match type(model).__name__:
        case "LinearRegressionModel":
            return LinearModel(model.intercept, model.coefficients.toArray())
        case "DecisionTreeRegressionModel":
            return _read_trees(spark, model, np.ones(1))
        case "RandomForestRegressionModel":
            return _read_trees(
                spark, model, np.array(model.treeWeights) / len(model.treeWeights)
            )
        case "GBTRegressionModel":
            return _read_trees(spark, model, np.array(model.treeWeights))
    return FittedRegressor(model)


def _read_trees(
    spark: SparkSession, model: "Transformer", tree_weights: np.ndarray
) -> Trees:
    with folders.scratch_scope():
        model.save(path := f"{folders.create_scratch_dir(spark)}/model")
        model_df = spark.read.parquet(f"{path}/data")
        if "nodeData" not in model_df.columns:
            model_df = model_df.selectExpr("0 AS treeID", "struct(*) AS nodeData")
        nodes_df = model_df.selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            f"if(nodeData.leftChild < 0, {LEAF}, nodeData.split.featureIndex) AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "nodeData.prediction AS value",
            "nodeData.gain * nodeData.impurityStats[0] AS gain",
        )
        table = nodes_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    columns = {name: table[name].to_numpy() for name in table.column_names}

    # MLlib numbers each tree's nodes depth-first; reorder them breadth-first.
    root_offsets = np.arange(len(table)) - columns["id"]
    children = (
        np.column_stack([columns["left"], columns["right"]]) + root_offsets[:, None]
    )
    levels = [np.flatnonzero(columns["id"] == 0)]
    while len(levels[-1]):
        levels.append(
            children[levels[-1][columns["feature"][levels[-1]] != LEAF]].ravel()
        )
    bfs_order = np.concatenate(levels)
    return Trees(
        *(columns[n][bfs_order] for n in ("feature", "threshold", "value", "gain")),
        tree_weights,
    )
