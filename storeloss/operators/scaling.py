"""Feature scalers, each fitted with one aggregation on training data and applied as a projection."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.functions.literals import double_sql, quoted

# A standard deviation below this is treated as floating-point noise on a constant column.
CONSTANT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Standardizer:
    """Z-score scaler using the population standard deviation. Constant columns become 0.

    MLlib's ``StandardScaler`` uses the sample standard deviation and requires a vector column.
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, measures: Sequence[str]) -> Self:
        """Compute means and standard deviations. On empty input, all measures count as constant."""
        stat_exprs = (
            f"array(avg({name}), stddev_pop({name}))" for name in map(quoted, measures)
        )
        stats = dict(zip(measures, df.selectExpr(*stat_exprs).first()))
        return cls(
            means={name: mean or 0.0 for name, (mean, _) in stats.items()},
            deviations={name: stddev or 0.0 for name, (_, stddev) in stats.items()},
        )

    @property
    def measures(self) -> list[str]:
        return list(self.means)

    def factor(self, name: str) -> float:
        """Return the scale factor applied to the measure after centring."""
        stddev = self.deviations[name]
        return 1 / stddev if stddev >= CONSTANT_TOLERANCE else 0.0

    def z_score_sql(self, name: str) -> str:
        """Return the SQL expression for the measure's z-score."""
        mean = double_sql(self.means[name])
        factor = double_sql(self.factor(name))
        return f"({quoted(name)} - {mean}) * {factor}"

    def vector(self, measures: Sequence[str] | None = None) -> Column:
        """Return an array column of z-scores for ``measures`` (default: all fitted measures)."""
        z_scores = map(
            self.z_score_sql, self.measures if measures is None else measures
        )
        return F.expr(f"array({', '.join(z_scores)})")

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each measure with its z-score."""
        return df.withColumns(
            {name: F.expr(self.z_score_sql(name)) for name in self.measures}
        )


@dataclass(frozen=True)
class SharedRange:
    """Min-max scales several columns to [0, 1] with a shared range, so equal values stay equal."""

    columns: tuple[str, ...]
    lowest: float | None
    highest: float | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute a single minimum and maximum across all the columns."""
        values = F.array(*columns)
        min_value, max_value = df.agg(
            F.min(F.array_min(values)), F.max(F.array_max(values))
        ).first()
        return cls(tuple(columns), min_value, max_value)

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale without clipping. A zero-width range gives 0; a fit on empty input gives null."""
        return df.withColumns(
            {name: self._scaled(F.col(name)) for name in self.columns}
        )

    def _scaled(self, value: Column) -> Column:
        if self.lowest is None:
            return F.lit(None).cast("double")
        if self.lowest == self.highest:
            return F.when(value.isNotNull(), 0.0)
        return (value - self.lowest) / float(self.highest - self.lowest)


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes measures and scales time features to a shared range; either is optional."""

    steps: tuple[Standardizer | SharedRange, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        measures: Sequence[str] = (),
        time_features: Sequence[str] = (),
    ) -> Self:
        """Fit on the training rows, so later data never leaks into the statistics."""
        scaler_specs = ((Standardizer, measures), (SharedRange, time_features))
        return cls(
            tuple(
                scaler.fit(df, columns) for scaler, columns in scaler_specs if columns
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted scalers, replacing the original columns."""
        for step in self.steps:
            df = step.transform(df)
        return df
