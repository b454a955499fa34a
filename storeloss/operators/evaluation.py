"""Evaluate models against a naive baseline that predicts the previous visit's loss.

Scored rows contain ``actual``, ``naive`` and ``predicted``, all in the target's original units.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.operators.scaling import CONSTANT_TOLERANCE
from storeloss.operators.summaries import union_with_overall
from storeloss.sources.local import MAX_SEGMENTS, collect_bounded, create_local_df

_DAYS_PER_MONTH = 30


def build_error_report(scored_df: DataFrame, segment_col: str) -> DataFrame:
    """Compute model and naive RMSE per segment, plus their overall weighted means.

    A segment's ``weight`` is its share of the rows that have a prediction.
    """
    errors = with_errors(scored_df.filter("predicted IS NOT NULL")).groupBy(segment_col)
    errors = errors.agg(F.count("*").alias("test_rows"), _rmse("model"), _rmse("naive"))
    rows = collect_bounded(errors, MAX_SEGMENTS, "segments")
    total_test_rows = sum(row.test_rows for row in rows)

    segments_df = _with_error_reduction(
        create_local_df(scored_df.sparkSession, rows, errors.schema), "rmse"
    )
    overall_df = segments_df.agg(
        F.lit(total_test_rows).cast("long").alias("test_rows"),
        F.lit(1.0).alias("weight"),
        *_weighted_means("rmse"),
    )
    segments_df = segments_df.withColumn("weight", F.col("test_rows") / total_test_rows)
    return union_with_overall(segments_df, overall_df, segment_col, level="segment")


def compare_with_baselines(scored_df: DataFrame, segment_col: str) -> DataFrame:
    """Compute each segment's row count per ``split`` and test RMSE for the model and two baselines.

    The baselines are the naive forecast and the segment's mean training target.
    """
    train_filter = "FILTER (WHERE split = 'train')"
    test_filter = "FILTER (WHERE split = 'test')"
    mean_shift = f"avg(actual) {test_filter} - avg(actual) {train_filter}"
    return scored_df.groupBy(segment_col).agg(
        F.expr(f"count(*) {train_filter} AS train_rows"),
        F.expr(f"count(*) {test_filter} AS test_rows"),
        F.expr(f"sqrt(avg(pow(predicted - actual, 2)) {test_filter}) AS model_rmse"),
        F.expr(f"sqrt(avg(pow(naive - actual, 2)) {test_filter}) AS naive_rmse"),
        F.expr(
            f"sqrt(var_pop(actual) {test_filter} + pow({mean_shift}, 2)) AS mean_rmse"
        ),
    )


def evaluate_lag_depths(
    lagged_df: DataFrame, value_col: str, lag_cols: Sequence[str]
) -> DataFrame:
    """Compute each lag ``depth``'s coverage, and its RMSE and correlation against ``value_col``."""

    def build_metrics_sql(depth: int, lag_col: str) -> str:
        stddevs = (
            f"stddev_pop({lag_col})",
            f"stddev_pop({value_col}) FILTER (WHERE {lag_col} IS NOT NULL)",
        )
        return f"""struct(
            {depth} AS depth,
            count({lag_col}) AS covered_rows,
            try_divide(count({lag_col}), count(*)) AS coverage,
            sqrt(avg(pow({lag_col} - {value_col}, 2))) AS rmse,
            if(least({", ".join(stddevs)}) >= {CONSTANT_TOLERANCE},
                covar_pop({lag_col}, {value_col}) / ({" * ".join(stddevs)}), NULL) AS correlation)"""

    depth_metrics = F.array(
        *(F.expr(build_metrics_sql(*pair)) for pair in enumerate(lag_cols, 1))
    )
    return lagged_df.agg(depth_metrics.alias("depths")).select(F.inline("depths"))


def with_errors(scored_df: DataFrame) -> DataFrame:
    """Add the absolute ``model_error`` and ``naive_error``."""
    return scored_df.selectExpr(
        "*",
        "abs(predicted - actual) AS model_error",
        "abs(naive - actual) AS naive_error",
    )


def errors_by_horizon(backtest_df: DataFrame, segment_col: str) -> DataFrame:
    """Compute model and naive MAE and RMSE per horizon and segment of a backtest."""
    return (
        with_errors(backtest_df.filter("predicted IS NOT NULL"))
        .groupBy("horizon", segment_col)
        .agg(
            F.count("*").alias("stores"),
            F.avg("model_error").alias("model_mae"),
            F.avg("naive_error").alias("naive_mae"),
            _rmse("model"),
            _rmse("naive"),
        )
    )


def improvement_by_horizon(
    errors_df: DataFrame, holdout_df: DataFrame, segment_col: str, store_count: int
) -> DataFrame:
    """Compute the weighted MAE reduction per horizon and its monthly value.

    Each segment from :func:`errors_by_horizon` is weighted by its total row count in ``holdout_df``.
    """
    weights_df = holdout_df.groupBy(segment_col).agg(F.count("*").alias("test_rows"))
    weighted_df = _with_error_reduction(errors_df.join(weights_df, segment_col), "mae")
    report_df = weighted_df.groupBy("horizon").agg(*_weighted_means("mae"))
    return report_df.withColumn(
        "monthly_value", F.col("decrease") * _DAYS_PER_MONTH * store_count
    )


def _rmse(prefix: str) -> Column:
    return F.expr(f"sqrt(avg({prefix}_error * {prefix}_error)) AS {prefix}_rmse")


def _with_error_reduction(errors_df: DataFrame, metric: str) -> DataFrame:
    reduction_sql = f"naive_{metric} - model_{metric}"
    return errors_df.selectExpr(
        "*",
        f"{reduction_sql} AS decrease",
        f"try_divide({reduction_sql}, naive_{metric}) AS relative_decrease",
    )


def _weighted_means(metric: str) -> list[Column]:
    """Build means weighted by ``test_rows``, ignoring nulls and segments where both errors are zero."""
    model_col = f"model_{metric}"
    naive_col = f"naive_{metric}"

    def weighted_mean(name: str) -> Column:
        weight = f"if({name} IS NOT NULL AND ({model_col} != 0 OR {naive_col} != 0), test_rows, NULL)"
        return F.expr(f"sum({weight} * {name}) / sum({weight}) AS {name}")

    return [
        weighted_mean(name)
        for name in (model_col, naive_col, "decrease", "relative_decrease")
    ]
