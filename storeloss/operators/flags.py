"""Aggregate daily loss rates by date range and region, flag outlier stores and rank items."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloss.columns import ITEM, PLAN_ID, STORE, VISIT, ZIP
from storeloss.functions.dates import timestamp_literal
from storeloss.operators.history import top_n_per_key
from storeloss.operators.joins import join_lookup

# Compare values at nine decimal places so that floating-point error does not affect the result.
_DECIMALS = 9
_ZERO_LOSS_TOLERANCE = 10.0**-_DECIMALS


@dataclass(frozen=True)
class DateRange:
    """A date range with inclusive bounds."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError("A date range cannot end before it starts.")

    def holds(self, date_col: str) -> Column:
        """Return whether the timestamp in ``date_col`` is within the range."""
        return F.col(date_col).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def total(self, rate_col: str, date_col: str) -> Column:
        """Build an aggregate of the mean daily rate in the range times its length in whole days.

        May 1 to May 31 counts as 30 days. The total is null if no rate falls within the range.
        """
        return (
            F.avg(F.when(self.holds(date_col), F.col(rate_col)))
            * (self.end - self.start).days
        )


@dataclass(frozen=True)
class FlagRule:
    """Flags losses of at least ``times`` the area minimum ``and``/``or`` ``amount`` above it."""

    times: float = 4
    amount: float = 100
    combine: str = "and"

    def __post_init__(self):
        if self.combine not in ("and", "or"):
            raise ValueError("combine must be 'and' or 'or'.")

    def applies(self, value: Column, area_min: Column) -> Column:
        """Return whether ``value`` is flagged; false if it is not positive or ``area_min`` is null."""
        meets_ratio = F.round(value / area_min, _DECIMALS) >= self.times
        meets_amount = F.round(value - area_min, _DECIMALS) >= self.amount
        is_outlier = (
            meets_ratio & meets_amount
            if self.combine == "and"
            else meets_ratio | meets_amount
        )
        return F.coalesce((value > _ZERO_LOSS_TOLERANCE) & is_outlier, F.lit(False))


def with_area_min(
    stores_df: DataFrame, value_cols: Sequence[str], area_col: str = ZIP
) -> DataFrame:
    """Add ``lowest_VALUE``: the minimum positive value among the stores in the same area.

    Uses an aggregation and a join because a window would put an entire area in one partition.
    """
    area_min_df = stores_df.groupBy(area_col).agg(
        *(
            F.min(F.when(F.col(c) > _ZERO_LOSS_TOLERANCE, F.col(c))).alias(
                f"lowest_{c}"
            )
            for c in value_cols
        )
    )
    return join_lookup(stores_df, area_min_df, [area_col], spread_by=STORE)


def flag_outliers(
    stores_df: DataFrame, value_col: str, rule: FlagRule, area_col: str = ZIP
) -> DataFrame:
    """Compare each store with a non-null area and a positive ``value_col`` to its area minimum.

    ``stores_df`` has one row per store and should be materialized.
    """
    positive_loss_df = stores_df.filter(
        (F.col(value_col) > _ZERO_LOSS_TOLERANCE) & F.isnotnull(area_col)
    )
    loss = F.col(value_col)
    area_min = F.col(f"lowest_{value_col}")
    return with_area_min(positive_loss_df, [value_col], area_col).select(
        STORE,
        area_col,
        value_col,
        area_min.alias("area_lowest"),
        (loss / area_min).alias("times_lowest"),
        (loss - area_min).alias("above_lowest"),
        rule.applies(loss, area_min).alias("flagged"),
    )


def compare_flags(
    stores_df: DataFrame,
    forecast_col: str,
    actual_col: str,
    rule: FlagRule,
    area_col: str = ZIP,
) -> DataFrame:
    """Compare forecast and actual flags and add the ``outcome``: hit, false_alarm, miss or quiet."""
    forecast_flag, actual_flag = (
        rule.applies(F.col(c), F.col(f"lowest_{c}")) for c in (forecast_col, actual_col)
    )
    outcome = (
        F.when(forecast_flag & actual_flag, "hit")
        .when(forecast_flag, "false_alarm")
        .when(actual_flag, "miss")
        .otherwise("quiet")
    )
    joined_df = with_area_min(stores_df, [forecast_col, actual_col], area_col)
    return joined_df.select(*stores_df.columns, outcome.alias("outcome"))


def flag_rates_by_quantile(
    stores_df: DataFrame, metric_cols: Sequence[str], num_bands: int = 5
) -> DataFrame:
    """Compute store flag rates and mean errors per quantile band of each area metric.

    Each store has ``flagged``, a count of ``tests`` and their summed ``error``. Tied values share a
    band, and band 0 holds stores with a null metric. The window runs over a metric's distinct
    values, so its size is bounded by the number of zips.
    """
    by_value_df = (
        stores_df.unpivot(
            ["flagged", "error", "tests"], list(metric_cols), "figure", "value"
        )
        .groupBy("figure", "value")
        .agg(
            F.count("*").alias("stores"),
            F.count_if("flagged").alias("flags"),
            F.sum("error").alias("error"),
            F.sum("tests").alias("tests"),
        )
    )
    window = Window.partitionBy("figure")
    non_null_count = F.sum(F.expr("if(value IS NULL, 0, stores)"))
    count_below = non_null_count.over(window.orderBy("value")) - F.col("stores")
    band = F.when(F.isnull("value"), 0).otherwise(
        1 + F.floor(num_bands * count_below / non_null_count.over(window))
    )
    overall_rate = F.sum("flags").over(window) / F.sum("stores").over(window)
    return (
        by_value_df.withColumns({"band": band.cast("int"), "overall": overall_rate})
        .groupBy("figure", "band")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("stores").alias("stores"),
            F.sum("flags").alias("flagged_stores"),
            F.expr("sum(flags) / sum(stores) AS flag_rate"),
            F.expr("try_divide(sum(flags) / sum(stores), max(overall)) AS rate_ratio"),
            F.expr("try_divide(sum(error), sum(tests)) AS mean_error"),
        )
    )


def roll_up_by_region(
    stores_df: DataFrame, level_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute subtotals along ``level_cols`` (coarsest first), plus a grand total labelled 'all'."""
    level = F.get(F.lit([*reversed(level_cols), "all"]), F.bit_count(F.grouping_id()))
    totals_df = (
        stores_df.fillna("unknown", list(level_cols))
        .rollup(*level_cols)
        .agg(
            level.alias("level"),
            F.count("*").alias("stores"),
            F.count(value_cols[0]).alias("forecast_stores"),
            *(F.sum(name).alias(name) for name in value_cols),
        )
    )
    return totals_df.fillna("all", list(level_cols)).select(
        "level", *level_cols, "stores", "forecast_stores", *value_cols
    )


def top_items_by_predicted_loss(scored_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` items per planned visit by predicted loss in dollars per day.

    Items are deduplicated within a visit by keeping the lowest ``plan_id``, which also breaks ties.
    """
    valid_df = scored_df.filter(f"predicted IS NOT NULL AND {ITEM} IS NOT NULL")
    items_df = top_n_per_key(
        valid_df, [STORE, VISIT, ITEM], [PLAN_ID], 1, "_copy"
    ).drop("_copy")
    items_df = items_df.withColumn("predicted_value", F.expr("predicted * unit_price"))
    return top_n_per_key(
        items_df, [STORE, VISIT], [F.desc("predicted_value"), PLAN_ID], n, "place"
    )
