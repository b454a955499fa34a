"""Jobs that add lagged loss features from earlier visits to each line."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.columns import (
    BY_CATEGORY,
    BY_ITEM,
    BY_STORE,
    CATEGORY,
    ITEM,
    RATE_COLUMNS,
    STORE,
    VALUE_RATE,
    lag_names,
)
from storeloss.operators import lags
from storeloss.operators.evaluation import evaluate_lag_depths
from storeloss.plans.stages import Stages

_LAG_LEVEL_KEYS = {
    "item": (STORE, CATEGORY, ITEM),
    "category": (STORE, CATEGORY),
    "store": (STORE,),
}


def lag_by_item(spark: SparkSession, data_dir: str, *, periods: int = 3) -> DataFrame:
    """Add item-level lags: the mean loss at the store's previous counts of the same item."""
    return _lag_at_level(Stages(spark, data_dir), "item", periods, BY_ITEM)


def lag_by_category(
    spark: SparkSession, data_dir: str, *, periods: int = 2
) -> DataFrame:
    """Add category-level lags: the mean loss at the store's previous counts of the category."""
    return _lag_at_level(Stages(spark, data_dir), "category", periods, BY_CATEGORY)


def lag_by_store(spark: SparkSession, data_dir: str, *, periods: int = 2) -> DataFrame:
    """Add store-level lags: the mean loss at the store's previous visits."""
    return _lag_at_level(Stages(spark, data_dir), "store", periods, BY_STORE)


def lag_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the item-level lagged loss, falling back to category level and then store level."""
    lines_df = Stages(spark, data_dir).stored_lines(CATEGORY, ITEM, VALUE_RATE)
    return lags.lag_with_fallback(lines_df, _LAG_LEVEL_KEYS, VALUE_RATE).drop(
        CATEGORY, ITEM, VALUE_RATE
    )


def lag_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest category-level loss as of four and thirteen weeks before each line's visit."""
    lines_df = Stages(spark, data_dir).stored_lines(CATEGORY, VALUE_RATE)
    return lags.lag_by_calendar(
        lines_df, _LAG_LEVEL_KEYS["category"], VALUE_RATE, [28, 91]
    ).drop(VALUE_RATE)


def lag_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy row-offset lag and flag lines whose own loss leaks into their lag."""
    lines_df = Stages(spark, data_dir).stored_lines(CATEGORY, VALUE_RATE)
    return lags.lag_positional(lines_df, _LAG_LEVEL_KEYS["category"], VALUE_RATE).drop(
        VALUE_RATE
    )


def lag_depth_screen(
    spark: SparkSession, data_dir: str, *, depths: int = 3
) -> DataFrame:
    """Evaluate the predictive power and row coverage of each lag level and depth."""
    lines_df = Stages(spark, data_dir).stored_lines(CATEGORY, ITEM, VALUE_RATE)

    def evaluate_level(level: str) -> DataFrame:
        lagged_df = lags.lag_by_visit(
            lines_df, _LAG_LEVEL_KEYS[level], [VALUE_RATE], depths
        )
        metrics_df = evaluate_lag_depths(
            lagged_df, VALUE_RATE, lag_names([VALUE_RATE], depths)
        )
        return metrics_df.select(F.lit(level).alias("level"), "*")

    return reduce(DataFrame.union, map(evaluate_level, _LAG_LEVEL_KEYS))


def _lag_at_level(stages: Stages, level: str, periods: int, suffix: str) -> DataFrame:
    key_cols = _LAG_LEVEL_KEYS[level]
    return lags.lag_by_visit(
        stages.stored_lines(*key_cols, *RATE_COLUMNS),
        key_cols,
        RATE_COLUMNS,
        periods,
        suffix,
    )
