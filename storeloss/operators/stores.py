"""Aggregate count lines to visit level, and visits to store level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloss.columns import (
    ACCOUNT,
    ACCOUNT_SHARES,
    AREA_FEATURES,
    RACK_FEATURES,
    RATE_COLUMNS,
    STORE,
    VISIT,
)
from storeloss.functions.dates import elapsed_days
from storeloss.functions.numbers import all_present
from storeloss.operators.cleaning import drop_columns
from storeloss.operators.enrichment import join_by_zip
from storeloss.operators.summaries import aggregate_with_overall

VISIT_MEASURES = (*RATE_COLUMNS, *RACK_FEATURES, *AREA_FEATURES)


def all_lines_name(rate: str) -> str:
    """Return the column name for a rate's mean over all clean lines of a visit.

    This mean includes lines with missing area metrics.
    """
    return f"{rate}_all_lines"


def roll_up_visits(
    lines_df: DataFrame, area_metrics_df: DataFrame, account_shares: bool = False
) -> DataFrame:
    """Aggregate clean count lines to one row per store and visit.

    ``line_count`` and the mean of each measure include only lines with complete area metrics; a
    visit with no such lines has a count of 0. Lags use every clean line, so each rate also has an
    unfiltered mean, named by :func:`all_lines_name`. All store-level data derives from this table,
    so the lines are scanned once and partially aggregated before the shuffle.

    ``account_shares`` adds a map from each account to its share of ``line_count``.
    """
    joined_df = join_by_zip(lines_df, area_metrics_df)
    joined_df = joined_df.withColumn("_counted", all_present(joined_df, AREA_FEATURES))
    sum_exprs = {
        "_lines": "count(*)",
        "line_count": "count_if(_counted)",
        **{all_lines_name(rate): f"sum({rate})" for rate in RATE_COLUMNS},
        **{name: f"sum({name}) FILTER (WHERE _counted)" for name in VISIT_MEASURES},
    }
    group_cols = [STORE, VISIT, ACCOUNT] if account_shares else [STORE, VISIT]
    totals_df = joined_df.groupBy(*group_cols).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in sum_exprs.items())
    )
    mean_exprs = [
        *(f"try_divide({name}, line_count) AS {name}" for name in VISIT_MEASURES),
        *(f"{name} / _lines AS {name}" for name in map(all_lines_name, RATE_COLUMNS)),
    ]
    if account_shares:
        account_counts = F.expr(
            f"collect_list(struct({ACCOUNT}, line_count)) FILTER (WHERE line_count > 0)"
        )
        totals_df = totals_df.groupBy(STORE, VISIT).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in sum_exprs),
            F.map_from_entries(account_counts).alias("_accounts"),
        )
        mean_exprs.append(
            f"transform_values(_accounts, (_, n) -> n / line_count) AS {ACCOUNT_SHARES}"
        )
    return totals_df.selectExpr(STORE, VISIT, "line_count", *mean_exprs)


def build_store_profiles(visits_df: DataFrame) -> DataFrame:
    """Aggregate :func:`roll_up_visits` rows with a positive ``line_count`` to one row per store.

    Measures are means weighted by line count. ``days_between_visits`` is the number of whole days
    from first to last visit divided by the number of visits, and is 0 for a single visit;
    ``mean_gap_days`` divides by the number of gaps instead.
    """
    weighted_mean_exprs = (
        f"sum({m} * line_count) / sum(line_count) AS {m}" for m in VISIT_MEASURES
    )
    span_days = elapsed_days("first_visit", "last_visit")
    return (
        visits_df.filter("line_count > 0")
        .groupBy(STORE)
        .agg(
            *map(F.expr, weighted_mean_exprs),
            F.avg("line_count").alias("avg_upc_per_visit"),
            F.count("*").alias("visits"),
            F.min(VISIT).alias("first_visit"),
            F.max(VISIT).alias("last_visit"),
        )
        .withColumns(
            {
                "days_between_visits": span_days / F.col("visits"),
                "mean_gap_days": F.try_divide(span_days, F.col("visits") - 1),
            }
        )
    )


def with_directory(stores_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Left join each store's location and site type from the directory, excluding coordinates."""
    lookup_df = drop_columns(directory_df, ["latitude", "longitude"], strict=False)
    return stores_df.join(lookup_df, STORE, "left")


def cadence_stats(stores_df: DataFrame, region_col: str) -> DataFrame:
    """Compute the mean and standard deviation of store visit cadence, per region and overall."""
    return aggregate_with_overall(
        stores_df.fillna({region_col: "unknown"}),
        region_col,
        level=region_col,
        aggregates=[
            F.count("*").alias("stores"),
            F.count_if(F.col("visits") == 1).alias("single_visit_stores"),
            F.avg("days_between_visits").alias("mean_days"),
            F.stddev_samp("days_between_visits").alias("stddev_days"),
            F.avg("mean_gap_days").alias("mean_gap_days"),
        ],
    )


def profile_segments(
    stores_df: DataFrame, segment_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Compute each segment's store count, share of all stores and lines, and measure means."""
    line_count = F.expr("sum(visits * avg_upc_per_visit)")
    total_stores, total_lines = stores_df.agg(F.count("*"), line_count).first()
    return stores_df.groupBy(segment_col).agg(
        F.count("*").alias("stores"),
        (F.count("*") / total_stores).alias("store_share"),
        (line_count / F.lit(total_lines)).alias("line_share"),
        *(F.avg(name).alias(name) for name in measure_cols),
    )
