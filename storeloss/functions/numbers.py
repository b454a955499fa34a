"""Expressions for missing values, rates and deterministic pseudorandom numbers."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.functions.literals import quoted


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.expr(f"if({_is_finite(column)}, {quoted(column)}, NULL)")


def sentinel_to_null(value: Column, sentinel: float = 0.0) -> Column:
    """Replace the source's missing-value ``sentinel`` with null."""
    return F.when(value != sentinel, value)


def all_present(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """Return true where none of the columns is null, NaN or infinite. The result is never null.

    Uses a plain conjunction so that the predicate can be pushed down to the Parquet scan.
    """
    dtypes = dict(df.dtypes)
    predicates = ["true"]
    for column in dtypes if columns is None else columns:
        predicates.append(f"{quoted(column)} IS NOT NULL")
        if dtypes[column] in ("float", "double"):
            predicates.append(_is_finite(column))
    return F.expr(" AND ".join(predicates))


def per_day(amount: Column, days: Column) -> Column:
    """Return the daily rate ``amount / days``, or null if ``days`` is zero."""
    return F.try_divide(amount, days)


def seeded_hash(seed: int, *keys: str | Column) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and keys.

    Unlike ``rand``, the result is independent of row order, partitioning and task retries.
    """
    return F.xxhash64(F.lit(seed).cast("long"), *keys)


def seeded_uniform(seed: int, *keys: str | Column) -> Column:
    """Scale :func:`seeded_hash` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(2**53)


def _is_finite(column: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({quoted(column)}) < double('inf')"
