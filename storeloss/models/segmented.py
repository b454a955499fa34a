"""Fitting one model per segment, and scoring each row with the model of its own segment."""

import io
import json
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial, reduce
from itertools import batched
from operator import or_
from typing import TYPE_CHECKING, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.functions.literals import array_literal, pushdown_barrier, index_in
from storeloss.functions.numbers import all_present
from storeloss.models.features import FeatureSpace
from storeloss.models.linear import LinearModel
from storeloss.models.mllib import FittedRegressor, Regressor
from storeloss.models.perceptron import Network
from storeloss.models.training import Fit, Learner, Model, TrainingSet
from storeloss.models.trees import Trees
from storeloss.operators.batches import to_matrix
from storeloss.session import run_concurrently, ship_package
from storeloss.sources import folders

if TYPE_CHECKING:
    from pyspark.ml import Estimator

T = TypeVar("T")
type Learners = Learner | Estimator | Mapping[Hashable, Learner | Estimator]

_MAX_CONCURRENT_BATCHES = 4

# The kinds of model that can be loaded, by class name. Add a custom learner's model class here.
MODEL_TYPES: dict[str, type] = {
    kind.__name__: kind for kind in (LinearModel, Network, Trees)
}


@dataclass(frozen=True, eq=False)
class SegmentModels:
    """The models by label of the ``segment`` column, with the scaling and levels they expect."""

    segment: str
    space: FeatureSpace
    models: dict[Hashable, Model | FittedRegressor]

    @property
    def are_linear(self) -> bool:
        return all(isinstance(model, LinearModel) for model in self.models.values())

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted``, null for a row that lacks a measure or whose segment has no model.

        This is a projection: no row is shuffled, and it applies to a stream as well. Linear models
        become plain arithmetic inside the JVM.
        """
        if self.are_linear:
            return self._transform_linear(rows)
        if self._in_mllib():
            return self._transform_apart(rows)
        shared = self.broadcast(rows.sparkSession)

        @F.arrow_udf("double")
        def predict(numbers: pa.Array, vectors: pa.Array) -> pa.Array:
            estimates = predict_by_segment(
                shared.value, numbers.to_numpy(), to_matrix(vectors)
            )
            return pa.array(estimates, mask=np.isnan(estimates))

        # Without this mark, a later filter on the prediction would run the models a second time.
        once = predict.asNondeterministic()
        return rows.withColumn(
            "predicted", once(self.model_number(), self.space.vector())
        )

    def model_number(self) -> Column:
        """Place of the row's model in :meth:`broadcast`; -1 if it has none."""
        return F.coalesce(index_in(list(self.models), F.col(self.segment)), F.lit(-1))

    def broadcast(self, spark: SparkSession):
        """Send the models to the executors. Their settings, or a check in training, bound them."""
        if self._in_mllib():
            raise TypeError(
                "Of MLlib's models, only trees and linear ones can run inside a task."
            )
        ship_package(spark)
        return spark.sparkContext.broadcast(list(self.models.values()))

    def linear_weights(self) -> Column:
        """The coefficients and, last, the intercept of the row's linear model; null if it has none.

        Looking them up keeps the generated code short, however many segments there are.
        """
        table = [
            [*model.coefficients.tolist(), model.intercept]
            for model in self.models.values()
        ]
        return F.get(array_literal(table, "array<double>"), self.model_number())

    def _transform_linear(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_weights", self.linear_weights())
        estimate = self.space.weighted_sum("_weights") + F.get(
            "_weights", len(self.space.names)
        )
        return rows.select("*", pushdown_barrier({"predicted": estimate})).drop(
            "_weights"
        )

    def _transform_apart(self, rows: DataFrame) -> DataFrame:
        """MLlib models score their own rows, and the other models the rest."""
        in_mllib = self._in_mllib()
        label = F.col(self.segment)
        complete = all_present(rows, [self.segment, *self.space.scaler.measures])
        others = replace(
            self, models={k: m for k, m in self.models.items() if k not in in_mllib}
        )
        scored = (
            model.transform(rows.filter(complete & (label == own)), self.space.vector())
            for own, model in in_mllib.items()
        )
        rest = rows.filter(~(complete & label.isin(*in_mllib)))
        return reduce(DataFrame.unionByName, scored, others.transform(rest))

    def _in_mllib(self) -> dict[Hashable, FittedRegressor]:
        return {
            k: model
            for k, model in self.models.items()
            if isinstance(model, FittedRegressor)
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write each model, as plain arrays or in MLlib's format, and then the feature space."""
        for number, model in enumerate(self.models.values()):
            if isinstance(model, FittedRegressor):
                model.save(f"{path}/model-{number}")
            else:
                folders.write_bytes(spark, f"{path}/model-{number}", _to_bytes(model))
        kinds = [(label, type(model).__name__) for label, model in self.models.items()]
        manifest = {
            "segment": self.segment,
            "space": self.space.to_json(),
            "models": kinds,
        }
        folders.write_bytes(
            spark, f"{path}/features.json", json.dumps(manifest).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read what :meth:`save` wrote."""

        def read(kind: str, location: str) -> Model | FittedRegressor:
            if kind == FittedRegressor.__name__:
                return FittedRegressor.load(location)
            return _from_bytes(MODEL_TYPES[kind], folders.read_bytes(spark, location))

        manifest = json.loads(folders.read_bytes(spark, f"{path}/features.json"))
        listed = enumerate(manifest["models"])
        models = {
            label: read(kind, f"{path}/model-{number}")
            for number, (label, kind) in listed
        }
        return cls(
            manifest["segment"], FeatureSpace.from_json(manifest["space"]), models
        )


def fit_per_segment(data: TrainingSet, learners: Learners) -> SegmentModels:
    """Fit every segment on all its rows, with one learner for all or a learner per label."""
    if not isinstance(learners, Mapping):
        learners = dict.fromkeys(data.labels, learners)
    if unserved := [label for label in data.labels if label not in learners]:
        raise ValueError(f"No learner is given for segments {unserved}.")
    fits = {
        label: Fit(as_learner(learners[label]), n)
        for n, label in enumerate(data.labels)
    }
    models = run_fits_in_batches(
        data, fits.values(), lambda kind, turn: kind.fit_all(data, turn)
    )
    return SegmentModels(
        data.segment, data.space, {k: models[fit] for k, fit in fits.items()}
    )


def as_learner(learner: "Learner | Estimator") -> Learner:
    """A learner as it is, or a ``pyspark.ml`` regressor as one."""
    return learner if isinstance(learner, Learner) else Regressor(learner)


def run_fits_in_batches(
    data: TrainingSet,
    fits: Iterable[Fit],
    work: Callable[[type[Learner], Sequence[Fit]], dict[Fit, T]],
) -> dict[Fit, T]:
    """Hand ``work`` as many fits as their kind of learner can hold, a few such turns at once."""
    kinds = defaultdict(list)
    for fit in fits:
        kinds[type(fit.learner)].append(fit)
    turns = [
        partial(work, k, turn)
        for k in kinds
        for turn in batched(kinds[k], k.fits_at_once)
    ]
    return reduce(or_, run_concurrently(data.spark, turns, _MAX_CONCURRENT_BATCHES), {})


def predict_by_segment(
    models: Sequence[Model], numbers: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Score each row with the model of its number; NaN if it lacks a model or a feature."""
    estimates = np.full(len(numbers), np.nan)
    numbers = np.where(np.isfinite(features).all(axis=1), numbers, -1)
    for number in np.unique(numbers[numbers >= 0]):
        rows = numbers == number
        estimates[rows] = models[number].predict(features[rows])
    return estimates


def _to_bytes(model: Model) -> bytes:
    buffer = io.BytesIO()
    np.savez(
        buffer, **{field.name: getattr(model, field.name) for field in fields(model)}
    )
    return buffer.getvalue()


def _from_bytes(kind: type, content: bytes) -> Model:
    with np.load(io.BytesIO(content)) as arrays:
        return kind(**{name: a if a.ndim else a.item() for name, a in arrays.items()})
