"""Recursive multi-step forecasting of store loss, using each prediction as the next step's lag.

A window function cannot reference its own output, so the recursion runs on one row per store that
holds the feature vectors for a small number of steps. Linear models fold over those steps in the
JVM. Other models process an Arrow batch of stores at a time, with one model call per step. Lags are
kept in dollars and standardised at each step.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.columns import FORECAST_LAGS, STORE, VALUE_RATE, VISIT
from storeloss.defaults import BACKTEST_HORIZONS, FORECAST_PERIODS
from storeloss.functions.dates import add_days
from storeloss.functions.literals import pushdown_barrier
from storeloss.models.segmented import SegmentModels, predict_by_segment
from storeloss.operators.batches import to_matrix
from storeloss.operators.history import top_n_per_key

LAG1, LAG2 = FORECAST_LAGS


def get_latest_visits(visits_df: DataFrame) -> DataFrame:
    """Return the latest visit for each store."""
    return top_n_per_key(visits_df, [STORE], [F.desc(VISIT)], 1, "_age").drop("_age")


def get_latest_state(visits_df: DataFrame) -> DataFrame:
    """Return the latest visit for each store, with its lags shifted for the next visit."""
    latest_df = get_latest_visits(visits_df)
    return (
        latest_df.drop(LAG2)
        .withColumnRenamed(LAG1, LAG2)
        .withColumnRenamed(VALUE_RATE, LAG1)
    )


def forecast_stores(
    stores_df: DataFrame,
    state_df: DataFrame,
    models: SegmentModels,
    periods: int = FORECAST_PERIODS,
) -> DataFrame:
    """Add an ``outlook`` array with the period, date, lags and forecast of each future visit.

    Visit N is expected N times ``days_between_visits`` after ``last_visit``. All features except
    the lags are held at their :func:`get_latest_state` values. Forecasts are null for stores with
    no state or no model.
    """
    steps = F.array_repeat(models.space.vector(), periods)
    predictions = _forecast_recursive(state_df, models, steps, F.col(LAG1), F.col(LAG2))

    def build_period_struct(period: Column) -> Column:
        date = add_days(F.col("last_visit"), period * F.col("days_between_visits"))
        indices = {"lag1": period, "lag2": period - 1, "forecast": period + 1}
        fields = (
            F.get("_series", index).alias(name) for name, index in indices.items()
        )
        return F.struct(period.alias("period"), date.alias("pred_date"), *fields)

    outlook = F.transform(F.sequence(F.lit(1), F.lit(periods)), build_period_struct)
    series_df = state_df.select(
        STORE, F.concat(F.array(LAG2, LAG1), predictions).alias("_series")
    )
    return (
        stores_df.join(series_df, STORE, "left")
        .withColumn("outlook", outlook)
        .drop("_series")
    )


def forecast_to_long(forecast_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`forecast_stores` into one row per store and period."""
    return forecast_df.select("*", F.inline("outlook")).drop("outlook")


def forecast_to_wide(
    forecast_df: DataFrame, periods: int = FORECAST_PERIODS
) -> DataFrame:
    """Flatten the output of :func:`forecast_stores` into forecast and date columns per period."""
    period_exprs = (
        f"outlook[{period - 1}].{field} AS period{period}_{suffix}"
        for period in range(1, periods + 1)
        for field, suffix in (
            ("forecast", f"forc_{VALUE_RATE}_per_item"),
            ("pred_date", "pred_date"),
        )
    )
    return forecast_df.selectExpr("*", *period_exprs).drop("outlook")


def backtest(
    holdout_df: DataFrame, models: SegmentModels, horizons: int = BACKTEST_HORIZONS
) -> DataFrame:
    """Forecast each store's first holdout visits, using only losses from before the holdout.

    Each visit is scored with its own features, but with earlier predictions as ``lag1`` and
    ``lag2``. The ``naive`` baseline carries the last observed loss forward.
    """
    step = F.struct(
        "horizon",
        VISIT,
        VALUE_RATE,
        LAG1,
        LAG2,
        models.space.vector().alias("features"),
    )
    # At most ``horizons`` steps are collected per store.
    stores_df = (
        top_n_per_key(holdout_df, [STORE], [VISIT], horizons, "horizon")
        .groupBy(STORE, models.segment)
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
    )
    lag1 = F.expr(f"steps[0].{LAG1}")
    lag2 = F.expr(f"steps[0].{LAG2}")
    predictions = _forecast_recursive(
        stores_df, models, F.col("steps.features"), lag1, lag2
    )
    scored_df = stores_df.select(
        "*", pushdown_barrier({"series": F.concat(F.array(lag2, lag1), predictions)})
    )
    return scored_df.select(
        STORE, models.segment, "series", F.inline("steps")
    ).selectExpr(
        STORE,
        "horizon",
        VISIT,
        models.segment,
        "series[horizon] AS lag1",
        "series[horizon - 1] AS lag2",
        f"{VALUE_RATE} AS actual",
        "series[1] AS naive",
        "series[horizon + 1] AS predicted",
    )


def make_next_visit_predictor(
    spark: SparkSession, models: SegmentModels
) -> Callable[..., np.ndarray]:
    """Build an executor-side predictor that takes model IDs, features and lags in dollars.

    The predictor modifies its ``features`` argument in place by writing the scaled lags into it.
    """
    broadcast_models = models.broadcast(spark)
    scaler = models.space.scaler
    lag_indices = [models.space.names.index(lag) for lag in FORECAST_LAGS]
    means = np.array([scaler.means[lag] for lag in FORECAST_LAGS])
    scale_factors = np.array([scaler.factor(lag) for lag in FORECAST_LAGS])

    def predict(
        model_ids: np.ndarray, features: np.ndarray, lags: np.ndarray
    ) -> np.ndarray:
        features[:, lag_indices] = (lags - means) * scale_factors
        return predict_by_segment(broadcast_models.value, model_ids, features)

    return predict


def _forecast_recursive(
    stores_df: DataFrame,
    models: SegmentModels,
    steps: Column,
    lag1: Column,
    lag2: Column,
) -> Column:
    """Return one prediction per feature vector in ``steps``, starting from the given lags."""
    if models.are_linear:
        return _forecast_recursive_linear(models, steps, lag1, lag2)
    predict = make_next_visit_predictor(stores_df.sparkSession, models)

    @F.arrow_udf("array<double>")
    def forecast_batch(
        model_ids: pa.Array, vectors: pa.Array, initial_lags: pa.Array
    ) -> pa.Array:
        features = to_matrix(vectors.flatten())
        lags = to_matrix(initial_lags).copy()
        lengths = vectors.value_lengths().to_numpy()
        model_ids = model_ids.to_numpy()
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        forecasts = np.empty(len(features))
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths > step)
            predictions = predict(
                model_ids[active], features[offsets[active] + step], lags[active]
            )
            forecasts[offsets[active] + step] = predictions
            lags[active] = np.column_stack([predictions, lags[active, 0]])
        return pa.ListArray.from_arrays(
            offsets, pa.array(forecasts, mask=np.isnan(forecasts))
        )

    return forecast_batch.asNondeterministic()(
        models.model_number(), steps, F.array(lag1, lag2)
    )


def _forecast_recursive_linear(
    models: SegmentModels, steps: Column, lag1: Column, lag2: Column
) -> Column:
    names = models.space.names
    scaler = models.space.scaler
    weights = models.linear_weights()

    def append_prediction(series: Column, features: Column) -> Column:
        terms = F.zip_with(
            F.array_append(features, 1.0), weights, lambda x, weight: x * weight
        )
        prediction = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        for offset, lag in enumerate(FORECAST_LAGS, 1):
            scaled_lag = (
                F.element_at(series, -offset) - scaler.means[lag]
            ) * scaler.factor(lag)
            prediction += weights[names.index(lag)] * (
                scaled_lag - features[names.index(lag)]
            )
        return F.array_append(series, prediction)

    return F.slice(
        F.aggregate(steps, F.array(lag2, lag1), append_prediction), 3, F.size(steps)
    )
