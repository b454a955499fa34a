"""Train/test splits, cross-validation folds, and store-level sampling.

Random assignment uses a hash of the seed and the row key, so it does not depend on row order.
"""

from collections.abc import Hashable, Mapping, Sequence
from datetime import datetime
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloss.columns import ROW_ID, VISIT
from storeloss.defaults import SEED
from storeloss.functions.dates import timestamp_literal
from storeloss.functions.literals import array_literal, index_in
from storeloss.functions.numbers import seeded_hash
from storeloss.operators.ordering import split_groups, with_index


def split_by_time(
    df: DataFrame, split_date: datetime, date_col: str = VISIT
) -> DataFrame:
    """Add a ``split`` column: 'train' before ``split_date`` and 'test' on or after it."""
    timestamp = F.col(date_col)
    cutoff = timestamp_literal(split_date)
    return df.withColumn(
        "split", F.when(timestamp < cutoff, "train").when(timestamp >= cutoff, "test")
    )


def split_stratified(
    df: DataFrame,
    stratum_col: str,
    test_share: float = 0.2,
    seed: int = SEED,
    key_col: str = ROW_ID,
) -> DataFrame:
    """Add a random, stratified ``split`` column with an exact test row quota per stratum.

    The quota is computed by :func:`apportion` and added as ``stratum_test_rows``. Rows with a null
    stratum are assigned to neither set.
    """

    def get_split_sizes(sizes):
        quotas = apportion(ceil_fraction(sum(sizes.values()), test_share), sizes)
        return {label: (quota, sizes[label] - quota) for label, quota in quotas.items()}

    split_index, split_sizes = split_groups(
        df, F.col(stratum_col), seeded_hash(seed, key_col), get_split_sizes
    )
    quotas = array_literal(
        [test_count for test_count, _ in split_sizes.values()], "long"
    )
    return df.withColumns(
        {
            "stratum_test_rows": F.get(
                quotas, index_in(list(split_sizes), F.col(stratum_col))
            ),
            "split": F.get(F.lit(["test", "train"]), split_index),
        }
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return df.filter("split = 'train'")


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return df.filter("split = 'test'")


def select_features_and_target(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    key_cols: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Select the key columns, the feature columns sorted by name, and the target column."""
    if target_col in feature_cols:
        raise ValueError(f"The target {target_col} cannot be a feature.")
    return df.select(*key_cols, *sorted(feature_cols), target_col)


def with_folds(
    df: DataFrame,
    num_folds: int,
    order_cols: Sequence[str],
    segment_col: str | None = None,
    min_fold_rows: int = 1,
) -> DataFrame:
    """Add a zero-based ``fold`` column that assigns rows to contiguous, equal-sized folds.

    Remainder rows go to the earlier folds. Folds are assigned within each segment. Rows with a null
    segment are dropped, as are segments too small for ``min_fold_rows`` rows per fold.
    """
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")

    def get_fold_sizes(sizes):
        return {
            label: [
                size // num_folds + (fold < size % num_folds)
                for fold in range(num_folds)
            ]
            for label, size in sizes.items()
            if size >= num_folds * min_fold_rows
        }

    sort_key, *secondary_keys = order_cols
    if secondary_keys or dict(df.dtypes)[sort_key] not in ("int", "bigint"):
        df = with_index(df, order_cols, "_place")
        sort_key = "_place"
    fold, _ = split_groups(
        df,
        F.col(segment_col) if segment_col else F.lit(0),
        F.col(sort_key),
        get_fold_sizes,
    )
    return df.withColumn("fold", fold).filter("fold IS NOT NULL").drop("_place")


def mark_sample(
    df: DataFrame, key_col: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Flag exactly ``fraction`` of the rows, rounded up, as ``sampled``. Keys must be unique."""

    def get_split_sizes(sizes):
        return {
            label: (ceil_fraction(n, fraction), n - ceil_fraction(n, fraction))
            for label, n in sizes.items()
        }

    split_index, _ = split_groups(
        df, F.lit(0), seeded_hash(seed, key_col), get_split_sizes
    )
    return df.withColumn("sampled", split_index == 0)


def ceil_fraction(total: int, fraction: float) -> int:
    """Return ``ceil(total * fraction)`` without floating-point error: 0.1 of 30 is 3, not 4."""
    if not 0 <= fraction <= 1:
        raise ValueError("A share must lie from 0 to 1.")
    return ceil(total * Fraction(str(fraction)))


def apportion(total_quota: int, sizes: Mapping[Hashable, int]) -> dict[Hashable, int]:
    """Allocate ``total_quota`` in proportion to ``sizes`` using the largest remainder method.

    Ties are broken by label.
    """
    total_size = sum(sizes.values())
    quotas = {label: total_quota * size // total_size for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(total_quota * sizes[label] % total_size), label)
    )
    for label in by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas
