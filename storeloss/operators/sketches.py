"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloss.functions.literals import array_literal
from storeloss.operators.summaries import aggregate_with_overall

# A sketch keeps 2**14 hashes: counts up to that are exact, larger ones have a 0.8% standard error.
_SKETCH_BITS = 14


def estimate_distinct(
    df: DataFrame, group_col: str, level: str, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``row_count`` and each key's estimated cardinality, per group and overall.

    Theta sketches keep the smallest hashes, so an estimate depends only on the set of values, and
    the per-group sketches merge into the overall one without a second pass.
    """
    sketches = df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        *(
            F.theta_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS).alias(name)
            for name, columns in keys.items()
        ),
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(n, _SKETCH_BITS)).alias(n)
        for n in keys
    )
    row_count = F.expr("coalesce(sum(row_count), 0) AS row_count")
    return aggregate_with_overall(sketches, group_col, level, [row_count, *estimates])


def estimate_percentiles(
    df: DataFrame,
    group_col: str,
    measures: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return one row per group, measure and percentile. ``value`` is observed, not interpolated."""
    quantiles = [percentile / 100 for percentile in percentiles]
    accuracy = round(1 / rank_error)
    wide_df = df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        *(
            F.percentile_approx(F.col(m).cast("double"), quantiles, accuracy).alias(m)
            for m in measures
        ),
    )
    long_df = wide_df.unpivot(
        [group_col, "row_count"], list(measures), "measure", "values"
    )
    return long_df.select("*", F.posexplode("values").alias("pos", "value")).select(
        group_col,
        "measure",
        F.get(array_literal(percentiles, "int"), "pos").alias("percentile"),
        "row_count",
        "value",
    )
