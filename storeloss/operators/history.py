"""Lags, as-of joins and ranking over irregular visit histories.

A chain that records all its outlets under one address creates a skewed key too large for one task,
so no window here spans all of a key's visits. Windows are partitioned by key and week (at most
604,800 visit timestamps), and only a few rows per week are shuffled together to carry values
across week boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeloss.columns import VISIT, lag_name
from storeloss.functions.dates import epoch_week


def with_previous_visits(
    visits_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    periods: int,
    suffix: str = "",
    date: str = VISIT,
) -> DataFrame:
    """Add lags 1 to ``periods`` of each value column. The input must be unique per key and date.

    The first window resolves the lags of visits with ``periods`` predecessors in the same week. The
    remaining visits are at the start of a week and their predecessors are all at the start or end
    of one, so a second window over just those boundary rows fills in their lags.
    """
    if periods < 1:
        raise ValueError("periods must be at least 1.")
    week_window = Window.partitionBy(*keys, "_week").orderBy(date)
    lag_exprs = {
        lag_name(value_col, period, suffix): F.lag(value_col, period).over(week_window)
        for value_col in value_cols
        for period in range(1, periods + 1)
    }
    boundary_flags = {
        "_opens": F.isnull(F.lag(date, periods).over(week_window)),
        "_closes": F.isnull(F.lead(date, periods).over(week_window)),
    }
    lagged_df = visits_df.withColumn("_week", epoch_week(date)).withColumns(
        lag_exprs | boundary_flags
    )

    # A null week puts a key's boundary rows in one window partition; interior rows keep their week.
    regrouped_df = lagged_df.withColumn(
        "_week", F.expr("if(_opens OR _closes, NULL, _week)")
    )
    is_week_start = F.col("_opens")
    filled_lags = {
        name: F.when(is_week_start, lag).otherwise(F.col(name))
        for name, lag in lag_exprs.items()
    }
    return regrouped_df.withColumns(filled_lags).drop("_week", "_opens", "_closes")


def join_visits_as_of(
    probe_df: DataFrame,
    visits_df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    inclusive: bool,
    date: str = VISIT,
) -> DataFrame:
    """Join each probe row to its key's latest visit before ``as_of_col``, as the struct ``found``.

    With ``inclusive``, a visit with an equal timestamp also matches. ``found`` holds the non-key
    columns of ``visits_df`` and is null if there is no match. Visits must be unique per key and
    date, and probe rows nearly unique per key and timestamp. Both inputs are read twice.

    The inputs are unioned into one timeline and forward-filled, so the cost is that of a sort,
    whereas a range join would pair every probe row with every earlier visit.
    """
    probe_fields = [name for name in probe_df.columns if name not in keys]
    visit_fields = [
        date,
        *(name for name in visits_df.columns if name not in (*keys, date)),
    ]
    probe_events_df = probe_df.select(
        *keys, F.col(as_of_col).alias("_at"), F.struct(*probe_fields).alias("_probe")
    )
    visit_events_df = visits_df.select(
        *keys, F.col(date).alias("_at"), F.struct(*visit_fields).alias("found")
    )
    timeline_df = probe_events_df.unionByName(
        visit_events_df, allowMissingColumns=True
    ).withColumn("_week", epoch_week("_at"))

    latest_visit = F.last("found", ignorenulls=True)
    key_window = Window.partitionBy(*keys).orderBy("_week")
    carry_forward_df = (
        timeline_df.groupBy(*keys, "_week")
        .agg(F.max("found").alias("found"), F.count("_probe").alias("_probes"))
        .withColumn(
            "found",
            latest_visit.over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter("_probes > 0 AND found IS NOT NULL")
        .drop("_probes")
    )

    # A carried-forward visit has a null ``_at``, so it sorts first in its week.
    tiebreaker = F.isnotnull("_probe") if inclusive else F.isnull("_probe")
    week_window = Window.partitionBy(*keys, "_week").orderBy("_at", tiebreaker)
    return (
        timeline_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumn(
            "found",
            latest_visit.over(week_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter("_probe IS NOT NULL")
        .select(*keys, "_probe.*", "found")
    )


def with_visit_number(
    visits_df: DataFrame,
    keys: Sequence[str],
    output_col: str = "visit_number",
    date: str = VISIT,
) -> DataFrame:
    """Number each key's visits from 1, oldest first, and add their count as ``visits``."""
    visits_df = visits_df.withColumn("_week", epoch_week(date))
    key_window = Window.partitionBy(*keys)
    week_offsets_df = (
        visits_df.groupBy(*keys, "_week")
        .agg(F.count("*").alias("_size"))
        .select(
            *keys,
            "_week",
            (F.sum("_size").over(key_window.orderBy("_week")) - F.col("_size")).alias(
                "_before"
            ),
            F.sum("_size").over(key_window).alias("visits"),
        )
    )
    row_in_week = F.row_number().over(Window.partitionBy(*keys, "_week").orderBy(date))
    numbered_df = visits_df.join(week_offsets_df, [*keys, "_week"]).withColumn(
        output_col, F.col("_before") + row_in_week
    )
    return numbered_df.drop("_week", "_before")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per
    key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
