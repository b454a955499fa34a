"""Lag features: losses at previous visits by store, category or item.

Lines are first averaged per key and visit. Lags are computed on that much smaller table and joined
back on key and visit time, which distributes even the largest store across the cluster. The join is
salted if a single visit has enough lines to cause skew. The input lines should be a materialized
table with a unique ``row_id``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloss.columns import ROW_ID, VISIT, lag_name, lag_names
from storeloss.functions.literals import array_literal
from storeloss.operators.cleaning import drop_incomplete
from storeloss.operators.history import (
    top_n_per_key,
    join_visits_as_of,
    with_previous_visits,
)
from storeloss.operators.joins import join_lookup
from storeloss.operators.ordering import with_index
from storeloss.sources.storage import materialize


def visit_means(
    lines: DataFrame, keys: Sequence[str], value_cols: Sequence[str], date: str = VISIT
) -> DataFrame:
    """Average each value column per key and visit, excluding lines with a missing key or date."""
    grouped = drop_incomplete(lines, [*keys, date]).groupBy(*keys, date)
    return grouped.agg(*(F.avg(col).alias(col) for col in value_cols))


def lag_by_visit(
    lines: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    periods: int = 2,
    suffix: str = "",
    date: str = VISIT,
    keep_incomplete: bool = True,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add ``VALUE_lagP`` + suffix: the key's mean value on its P-th previous distinct date.

    Lines with any missing lag are dropped if ``keep_incomplete`` is False. When ``lines`` is a
    subset of a larger table, pass that table as ``history`` to compute the means from it.
    """
    history = lines if history is None else history
    visits = visit_means(history, keys, value_cols, date)
    lags = with_previous_visits(visits, keys, value_cols, periods, suffix, date).drop(
        *value_cols
    )
    lag_cols = lag_names(value_cols, periods, suffix)
    lags, how = (
        (lags, "left")
        if keep_incomplete
        else (drop_incomplete(lags, lag_cols), "inner")
    )
    lagged = join_lookup(lines, lags, [*keys, date], ROW_ID, how, keys_from=history)
    return lagged.select(*lines.columns, *lag_cols)


def lag_with_fallback(
    lines: DataFrame,
    levels: Mapping[str, Sequence[str]],
    value_col: str,
    date: str = VISIT,
) -> DataFrame:
    """Add ``lag1`` and ``lag_date`` from the first ``level`` that has an earlier visit.

    ``levels`` maps level names to key columns, finest grain first, each a superset of the next. If
    no level has an earlier visit, ``level`` is 'none'. The levels are coalesced at visit grain, so
    the lines themselves are joined only once.
    """
    resolved, join_keys = None, None
    for level, keys in reversed(levels.items()):
        visits = visit_means(lines, keys, [value_col], date)
        lag_date = F.col(lag_name(date, 1))
        lag_struct = F.struct(
            F.lit(level).alias("level"),
            lag_date.alias("lag_date"),
            F.col(lag_name(value_col, 1)).alias("lag1"),
        )
        lags = with_previous_visits(
            visits, keys, [value_col, date], 1, date=date
        ).select(*keys, date, F.when(lag_date.isNotNull(), lag_struct).alias("_found"))
        if resolved is not None:
            lags = lags.join(
                resolved.withColumnRenamed("_found", "_coarser"), join_keys, "left"
            )
            lags = lags.withColumn("_found", F.coalesce("_found", "_coarser")).drop(
                "_coarser"
            )
        resolved, join_keys = lags, [*keys, date]
    return join_lookup(lines, resolved, join_keys, ROW_ID).select(
        *lines.columns,
        F.coalesce("_found.level", F.lit("none")).alias("level"),
        "_found.lag_date",
        "_found.lag1",
    )


def lag_by_calendar(
    lines: DataFrame,
    keys: Sequence[str],
    value_col: str,
    days: Sequence[int],
    date: str = VISIT,
) -> DataFrame:
    """Add ``lag_date_Dd`` and ``lag_Dd``: date and mean of the last visit D or more days back."""
    visits = materialize(visit_means(lines, keys, [value_col], date))
    cutoffs = visits.select(
        *keys, date, F.explode(array_literal(days, "int")).alias("_days")
    )
    cutoffs = cutoffs.withColumn("_moment", F.col(date) - F.make_dt_interval("_days"))
    matches = join_visits_as_of(
        cutoffs, visits, keys, "_moment", inclusive=True, date=date
    )
    lag_exprs = {
        name: F.max(F.when(F.col("_days") == lag_days, F.col("found")[field]))
        for lag_days in days
        for name, field in (
            (f"lag_date_{lag_days}d", date),
            (f"lag_{lag_days}d", value_col),
        )
    }
    visit_lags = (
        matches.filter("found IS NOT NULL")
        .groupBy(*keys, date)
        .agg(*(expr.alias(name) for name, expr in lag_exprs.items()))
    )
    return join_lookup(lines, visit_lags, [*keys, date], ROW_ID).select(
        *lines.columns, *lag_exprs
    )


def lag_positional(
    lines: DataFrame,
    keys: Sequence[str],
    value_col: str,
    periods: int = 2,
    date: str = VISIT,
    row_id: str = ROW_ID,
) -> DataFrame:
    """Add the legacy lags, which are offset by lines instead of visits. Not meant for new models.

    Each key's lines are numbered newest first. With L distinct dates, line i gets ``lagP`` only if
    i + P <= L, and its value is the mean on the date of line i + P. That may be the line's own
    visit; ``leaks`` flags this target leakage. Keys and dates must not be null.
    """
    lines = with_index(lines, [*keys, F.desc(date), row_id], "_line")
    visits = materialize(
        lines.groupBy(*keys, date).agg(
            F.avg(value_col).alias("_mean"),
            F.min("_line").alias("_start"),
            F.max("_line").alias("_end"),
        )
    )
    index_limits = visits.groupBy(*keys).agg(
        (F.min("_start") + F.count("*") - 1).alias("_reach")
    )
    visits = join_lookup(visits, index_limits, keys, spread_by=date)
    visits = with_previous_visits(visits, keys, ["_mean", "_end"], periods, date=date)

    lag_exprs, leak_conditions = [], []
    for period in range(1, periods + 1):
        source_index = F.col("_line") + period
        has_lag = source_index <= F.col("_reach")
        is_same_visit = source_index <= F.col("_end")
        mean = F.when(is_same_visit, F.col("_mean"))
        for offset in range(1, period + 1):
            prev_end, prev_mean = (
                F.col(lag_name(name, offset)) for name in ("_end", "_mean")
            )
            mean = mean.when(source_index <= prev_end, prev_mean)
        lag_exprs.append(F.when(has_lag, mean).alias(f"lag{period}"))
        leak_conditions.append(has_lag & is_same_visit)
    input_cols = lines.drop("_line").columns
    return join_lookup(lines, visits, [*keys, date], row_id).select(
        *input_cols, *lag_exprs, reduce(or_, leak_conditions).alias("leaks")
    )


def lag_from_history(
    lines: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    periods: int = 2,
    suffix: str = "",
    date: str = VISIT,
    row_id: str = ROW_ID,
) -> DataFrame:
    """Add the same lags as :func:`lag_by_visit` to lines that have not been counted yet.

    ``history`` is the materialized output of :func:`visit_means`. Only visits strictly before a
    line's date are used. Lines with a missing key or date get null lags.

    Usually every line is dated after its key's last visit, so only the latest visits per key are
    needed. Otherwise this falls back to an as-of join against the full history.
    """
    lag_specs = [
        (col, period) for col in value_cols for period in range(1, periods + 1)
    ]
    lag_cols = lag_names(value_cols, periods, suffix)
    recent = top_n_per_key(history, keys, [F.desc(date)], periods, "_age").groupBy(
        *keys
    )
    means = (
        F.max(F.when(F.col("_age") == period, F.col(col))) for col, period in lag_specs
    )
    recent = recent.agg(
        F.max(date).alias("_last"), *(m.alias(n) for m, n in zip(means, lag_cols))
    )
    joined = join_lookup(lines, materialize(recent), keys, spread_by=row_id)
    if joined.filter(F.col(date) <= F.col("_last")).isEmpty():
        lags = (F.when(F.isnotnull(date), F.col(name)).alias(name) for name in lag_cols)
        return joined.select(*lines.columns, *lags)

    visits = with_previous_visits(history, keys, value_cols, periods, date=date)
    cutoffs = drop_incomplete(lines.select(*keys, date)).distinct()
    fields = (
        lag_name(col, period - 1) if period > 1 else col for col, period in lag_specs
    )
    lags = join_visits_as_of(
        cutoffs, materialize(visits), keys, date, inclusive=False, date=date
    ).select(
        *keys,
        date,
        *(F.col("found")[field].alias(name) for field, name in zip(fields, lag_cols)),
    )
    return join_lookup(lines, lags, [*keys, date], row_id).select(
        *lines.columns, *lag_cols
    )
