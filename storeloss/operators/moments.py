"""Single-pass means and co-moments, and the column distances and PCA derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.functions.literals import double_sql
from storeloss.operators.scaling import CONSTANT_TOLERANCE, Standardizer
from storeloss.sources.local import collect_bounded, create_local_df

_MAX_GROUPS = 200_000


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, column means and scatter matrix (sums of products of deviations from the mean)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(len(matrix), mean, centred.T @ centred)

    def __add__(self, other: Self) -> Self:
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(count, mean, self.scatter + other.scatter + between_scatter)


def grouped_moments(
    df: DataFrame, vector: Column, num_features: int, keys: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute the moments of an array column of length ``num_features``, grouped by ``keys``.

    Uses a single aggregation of uncentred sums of products. To avoid losing precision, pass
    z-scores or other values whose mean is not much larger than their standard deviation.
    """
    feature_cols = [f"x{i}" for i in range(num_features)]
    flat_df = df.select(*keys, vector.alias("x"))
    flat_df = flat_df.selectExpr(
        *keys, *(f"x[{i}] AS x{i}" for i in range(num_features))
    )
    terms = [
        *feature_cols,
        *map(" * ".join, combinations_with_replacement(feature_cols, 2)),
    ]
    sums = F.expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS sums")
    groups = (
        flat_df.groupBy(*keys).agg(F.count("*").alias("rows"), sums).filter("rows > 0")
    )

    moments, (row_idx, col_idx) = {}, np.triu_indices(num_features)
    for *key, count, totals in collect_bounded(
        groups, _MAX_GROUPS, "groups of moments"
    ):
        mean = np.array(totals[:num_features]) / count
        products = np.empty((num_features, num_features))
        products[row_idx, col_idx] = products[col_idx, row_idx] = totals[num_features:]
        moments[tuple(key)] = Moments(
            count, mean, products - count * np.outer(mean, mean)
        )
    return moments


def vector_moments(df: DataFrame, vector: Column, num_features: int) -> Moments | None:
    """Return the moments of an array column over all rows, or None if ``df`` is empty."""
    return grouped_moments(df, vector, num_features).get(())


def column_distances(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the cosine, Euclidean and correlation distance between every pair of columns.

    Scans ``df`` twice. Distances that are undefined, because a column is all zeros or constant,
    are null.
    """
    names = sorted(columns)
    scaler = Standardizer.fit(df, names)
    z_moments = vector_moments(df, scaler.vector(), len(names))
    rows = []
    if z_moments:
        mean = np.array([*scaler.means.values()])
        stddev = [*scaler.deviations.values()]
        moments = Moments(
            z_moments.count, mean, z_moments.scatter * np.outer(stddev, stddev)
        )
        pairs = combinations(range(len(names)), 2)
        rows = [
            (names[a], names[b], *_compute_pair_distances(moments, a, b))
            for a, b in pairs
        ]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature_a string, feature_b string, "
        "cosine_distance double, euclidean_distance double, correlation_distance double",
    )


def _compute_pair_distances(
    moments: Moments, a: int, b: int
) -> tuple[float | None, float, float | None]:
    count = moments.count
    mean = moments.mean
    scatter = moments.scatter
    gram = scatter + count * np.outer(mean, mean)
    norm_product = np.sqrt(gram[a, a] * gram[b, b])
    sq_dist = (
        scatter[a, a]
        + scatter[b, b]
        - 2 * scatter[a, b]
        + count * (mean[a] - mean[b]) ** 2
    )
    has_variance = (
        np.sqrt(min(scatter[a, a], scatter[b, b]) / count) >= CONSTANT_TOLERANCE
    )
    return (
        1 - gram[a, b] / norm_product if norm_product else None,
        np.sqrt(max(sq_dist, 0.0)),
        (
            1 - scatter[a, b] / np.sqrt(scatter[a, a] * scatter[b, b])
            if has_variance
            else None
        ),
    )


def with_principal_components(
    df: DataFrame, features_col: str, num_features: int, num_components: int = 2
) -> DataFrame:
    """Add ``pcN``, the projection onto the N-th principal component, and ``pcN_variance_share``.

    Each component's sign is chosen so its largest-magnitude entry (the first on a tie) is positive.
    """
    moments = vector_moments(df, F.col(features_col), num_features) or Moments.of(
        np.zeros((1, num_features))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter)
    total_scatter = np.trace(moments.scatter)

    projections, variance_shares = {}, {}
    for n in range(1, num_components + 1):
        component = eigenvectors[:, -n]
        component = component * np.sign(component[np.abs(component).round(9).argmax()])
        terms = (
            f"({features_col}[{axis}] - {double_sql(mean)}) * {double_sql(weight)}"
            for axis, (mean, weight) in enumerate(zip(moments.mean, component))
        )
        share = (
            float(max(eigenvalues[-n], 0.0) / total_scatter) if total_scatter else None
        )
        projections[f"pc{n}"] = F.expr(" + ".join(terms))
        variance_shares[f"pc{n}_variance_share"] = F.lit(share).cast("double")
    return df.withColumns(projections | variance_shares)
