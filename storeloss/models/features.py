"""Feature scaling and encoding for model inputs."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.operators.indicators import CategoryLevels, OneHotEncoder
from storeloss.operators.moments import Moments, grouped_moments
from storeloss.operators.scaling import Standardizer
from storeloss.session import run_concurrently


@dataclass(frozen=True)
class FeatureSpace:
    """Standardised numeric features followed by one-hot features, both fitted on training data."""

    scaler: Standardizer
    levels: tuple[CategoryLevels, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> Self:
        """Fit the scaler and one-hot encoder on all rows, across segments."""
        scaler, encoder = run_concurrently(
            df.sparkSession,
            [
                lambda: Standardizer.fit(df, numeric_cols),
                lambda: OneHotEncoder.fit(df, categorical_cols),
            ],
        )
        return cls(scaler, encoder.levels)

    @property
    def names(self) -> list[str]:
        """Feature names, in the same order as :meth:`vector`."""
        return [
            *self.scaler.measures,
            *(name for levels in self.levels for name in levels.names),
        ]

    def vector(self) -> Column:
        """Return the feature vector as an ``array<double>`` column."""
        return F.concat(
            self.scaler.vector(), *(levels.vector() for levels in self.levels)
        )

    def weighted_sum(self, weights_col: str) -> Column:
        """Return the dot product of the features and an array column, without building a vector."""
        numeric_cols = self.scaler.measures
        terms = (
            f"{self.scaler.z_score_sql(c)} * get({weights_col}, {i})"
            for i, c in enumerate(numeric_cols)
        )
        total = F.expr(" + ".join(terms))
        offset = len(numeric_cols)
        for levels in self.levels:
            total += levels.weighted_sum(F.col(weights_col), offset)
            offset += len(levels.values)
        return total

    def moments(
        self, df: DataFrame, target_col: str, keys: Sequence[str]
    ) -> dict[tuple, Moments]:
        """Compute feature and target moments per key, with the target in the last position.

        Rows are also grouped by category level. One-hot features are constant within such a group,
        so cross-products are only needed for the few remaining entries.
        """
        unmixed = [levels for levels in self.levels if not levels.mixed]
        subspace = replace(
            self, levels=tuple(levels for levels in self.levels if levels.mixed)
        )
        values = F.array_append(subspace.vector(), F.col(target_col).cast("double"))
        group_cols = [*keys, *(levels.column for levels in unmixed)]

        indices = {name: i for i, name in enumerate(self.names)}
        dim = len(indices) + 1
        varying = [*(indices[name] for name in subspace.names), len(indices)]
        totals = {}
        for group, stats in grouped_moments(
            df, values, len(varying), group_cols
        ).items():
            key, group_levels = group[: len(keys)], zip(unmixed, group[len(keys) :])
            mean = np.zeros(dim)
            scatter = np.zeros((dim, dim))
            mean[
                [
                    indices[f"{c.column}_{level}"]
                    for c, level in group_levels
                    if level in c.values
                ]
            ] = 1
            mean[varying], scatter[np.ix_(varying, varying)] = stats.mean, stats.scatter
            full_moments = Moments(stats.count, mean, scatter)
            totals[key] = totals[key] + full_moments if key in totals else full_moments
        return totals

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        payload = json.loads(text)
        levels = (
            CategoryLevels(v["column"], tuple(v["values"]), v["mixed"])
            for v in payload["levels"]
        )
        return cls(Standardizer(**payload["scaler"]), tuple(levels))
