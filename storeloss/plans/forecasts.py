"""Jobs that forecast each store's loss, backtest the forecasts, and flag outlier stores.

Forecasts are in dollars per day for the store's average item.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.columns import (
    CLUSTER,
    FORECAST_CONTEXT_FEATURES,
    SITE_TYPE,
    STORE,
    VISIT,
    ZIP,
)
from storeloss.defaults import BACKTEST_HORIZONS, FORECAST_PERIODS, SPLIT_DATE
from storeloss.functions.dates import add_days
from storeloss.functions.postal import zip_to_int
from storeloss.models import forecasting
from storeloss.models.grids import PRESET_NETWORKS
from storeloss.models.linear import Ridge
from storeloss.models.perceptron import Perceptron
from storeloss.models.segmented import Learners, SegmentModels
from storeloss.models.tasks import STORE_LOSS
from storeloss.models.valuation import VALUED, value_between
from storeloss.operators import evaluation, flags
from storeloss.operators.enrichment import (
    build_area_metrics,
    income_by_zip,
    join_by_zip,
)
from storeloss.operators.segments import StoreClusters
from storeloss.operators.splits import held_out_rows, training_rows
from storeloss.operators.stores import with_directory
from storeloss.plans.stages import Stages
from storeloss.sources.folders import resolve_output_dir
from storeloss.sources.storage import materialize, write_table

_AUDITED_METRICS = ("avg_income", "unemp_rate", "fd_ratio", "dens_sq_mile")
_SCHEDULE_COLUMNS = (STORE, "last_visit", "days_between_visits", "avg_upc_per_visit")
_PLANNING_MONTH = flags.DateRange(datetime(2018, 5, 1), datetime(2018, 5, 31))
_HELD_OUT_MONTH = flags.DateRange(datetime(2018, 2, 1), datetime(2018, 2, 28))


@dataclass(frozen=True)
class Forecaster:
    """Materialized store profiles and visit features, with models fitted on the training set."""

    stores: DataFrame
    rows: DataFrame
    models: SegmentModels

    def publish_forecast(
        self, output_path: str, periods: int, *extra_cols: str
    ) -> DataFrame:
        """Write the artifacts for date range valuation and return one row per store and period."""
        self.models.save(self.rows.sparkSession, f"{output_path}/forecast_models")
        state_df = write_table(
            forecasting.get_latest_state(self.rows), f"{output_path}/forecast_state"
        )
        forecast_df = forecasting.forecast_stores(
            self.stores, state_df, self.models, periods
        )
        forecast_df = write_table(forecast_df, f"{output_path}/store_outlook")
        write_table(
            forecasting.forecast_to_wide(forecast_df, periods),
            f"{output_path}/store_forecast",
        )
        key_cols = (STORE, "period", self.models.segment, *extra_cols)
        return forecasting.forecast_to_long(forecast_df).select(
            *key_cols, "pred_date", "lag1", "lag2", "forecast"
        )

    def values(self, date_range: flags.DateRange) -> DataFrame:
        return value_between(
            self.stores,
            forecasting.get_latest_state(self.rows),
            self.models,
            date_range,
        )

    def one_step_errors(self) -> DataFrame:
        scored_df = STORE_LOSS.score(held_out_rows(self.rows), self.models)
        return evaluation.build_error_report(scored_df, self.models.segment)

    def backtest(self, horizons: int = BACKTEST_HORIZONS) -> DataFrame:
        return forecasting.backtest(held_out_rows(self.rows), self.models, horizons)

    def improvement(self, errors_df: DataFrame) -> DataFrame:
        test_df = held_out_rows(self.rows)
        segment_col = self.models.segment
        return evaluation.improvement_by_horizon(
            errors_df, test_df, segment_col, self.stores.count()
        )

    def publish_backtest(self, output_path: str, horizons: int) -> DataFrame:
        """Write the backtest predictions and per-horizon metrics, and return the predictions."""
        backtest_df = write_table(self.backtest(horizons), f"{output_path}/backtest")
        errors_df = evaluation.errors_by_horizon(backtest_df, self.models.segment)
        errors_df = write_table(errors_df, f"{output_path}/horizon_errors")
        write_table(self.improvement(errors_df), f"{output_path}/horizon_improvement")
        return backtest_df


def latest_visit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's initial forecast state, taken from its latest visit."""
    stages = Stages(spark, data_dir, keep_visits=True)
    return forecasting.get_latest_state(stages.forecast_rows(stages.stores)).select(
        STORE,
        VISIT,
        add_days(F.col(VISIT), F.col("days_between_visits")).alias("next_visit"),
        F.col(forecasting.LAG1).alias("lag1"),
        F.col(forecasting.LAG2).alias("lag2"),
        *FORECAST_CONTEXT_FEATURES,
    )


def store_ridge_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: int = FORECAST_PERIODS,
    split_date: datetime = SPLIT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast loss at each store's next visits with a ridge model per site type.

    Writes the store profiles to ``store_forecast``, with a forecast and a date column per period.
    """
    output_path = resolve_output_dir(spark, output_dir, "store_ridge_forecast")
    forecaster = _fit_site_type_forecaster(spark, data_dir, split_date)
    return forecaster.publish_forecast(output_path, periods).drop("lag1", "lag2")


def one_step_error_report(
    spark: SparkSession, data_dir: str, *, split_date: datetime = SPLIT_DATE
) -> DataFrame:
    """Compare one-step-ahead errors of the store ridge models with the naive baseline.

    The models use observed lags; the baseline repeats the previous visit's loss.
    """
    return _fit_site_type_forecaster(spark, data_dir, split_date).one_step_errors()


def store_ridge_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: int = BACKTEST_HORIZONS,
    split_date: datetime = SPLIT_DATE,
) -> DataFrame:
    """Backtest the store ridge models on the held-out months and return each visit's error."""
    backtest_df = _fit_site_type_forecaster(spark, data_dir, split_date).backtest(
        horizons
    )
    visits_df = backtest_df.select(
        STORE, "horizon", SITE_TYPE, VISIT, "actual", "naive", "predicted"
    )
    return evaluation.with_errors(visits_df.filter("predicted IS NOT NULL"))


def horizon_errors(
    spark: SparkSession, data_dir: str, *, split_date: datetime = SPLIT_DATE
) -> DataFrame:
    """Report model and naive baseline errors by forecast horizon and site type."""
    backtest_df = _fit_site_type_forecaster(spark, data_dir, split_date).backtest()
    return evaluation.errors_by_horizon(backtest_df, SITE_TYPE)


def horizon_improvement(
    spark: SparkSession, data_dir: str, *, split_date: datetime = SPLIT_DATE
) -> DataFrame:
    """Report the improvement over the naive baseline at each horizon, and its monthly value."""
    forecaster = _fit_site_type_forecaster(spark, data_dir, split_date)
    return forecaster.improvement(
        evaluation.errors_by_horizon(forecaster.backtest(), SITE_TYPE)
    )


def forecast_store_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: int = FORECAST_PERIODS,
    presets: bool = False,
    split_date: datetime = SPLIT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast loss at each store's next visits with a neural network per store cluster.

    With ``presets``, each cluster uses its own manually chosen network configuration. Writes
    ``store_forecast``, ``store_clusters`` and ``forecast_models``.
    """
    output_path = resolve_output_dir(spark, output_dir, "forecast_store_loss")
    learners = dict(enumerate(PRESET_NETWORKS)) if presets else Perceptron()
    forecaster = _fit_cluster_forecaster(
        _build_visit_stages(spark, data_dir), learners, split_date, output_path
    )
    return forecaster.publish_forecast(output_path, periods)


def forecast_from_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    periods: int = FORECAST_PERIODS,
    split_date: datetime = SPLIT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh every store's forecast from saved clusters and models, without retraining.

    ``model_dir`` is the output directory of a job that fitted forecast models per cluster. If
    omitted, clusters and models are first fitted on the visits before ``split_date``. Unseen stores
    are marked ``new_store`` and assigned to the nearest centroid. Writes ``store_forecast``.
    """
    stages = _build_visit_stages(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "forecast_from_saved_models")
    if model_dir is None:
        model_dir = f"{output_path}/first_run"
        initial_forecaster = _fit_cluster_forecaster(
            stages.until(split_date), Perceptron(), split_date, model_dir
        )
        initial_forecaster.models.save(spark, f"{model_dir}/forecast_models")
    models = SegmentModels.load(spark, f"{model_dir}/forecast_models")
    stores_df = materialize(
        StoreClusters.load(spark, f"{model_dir}/store_clusters").place(stages.stores)
    )
    forecaster = Forecaster(stores_df, stages.forecast_rows(stores_df, CLUSTER), models)
    return forecaster.publish_forecast(output_path, periods, "new_store")


def backtest_store_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: int = BACKTEST_HORIZONS,
    split_date: datetime = SPLIT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the per-cluster neural networks against the naive baseline (last known loss).

    The held-out months are also excluded from clustering to avoid leakage. Writes ``backtest``,
    per-cluster errors to ``horizon_errors``, and the weighted error reduction to
    ``horizon_improvement``.
    """
    stages = _build_visit_stages(spark, data_dir)
    stores_df, features_df = stage_with_cluster_labels(
        stages, stages.clusters(before=split_date), split_date
    )
    models = STORE_LOSS.fit(training_rows(features_df), CLUSTER, Perceptron())
    output_path = resolve_output_dir(spark, output_dir, "backtest_store_forecast")
    return Forecaster(stores_df, features_df, models).publish_backtest(
        output_path, horizons
    )


def window_value(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = _PLANNING_MONTH.start,
    end: datetime = _PLANNING_MONTH.end,
    forecast_dir: str | None = None,
) -> DataFrame:
    """Compute the dollar value of each store's forecast loss between two dates.

    ``item_value`` is for the store's average item; ``store_value`` scales it by items per visit.
    All expected visits in the range are included, regardless of horizon; ``status`` gives the
    reason for null values. ``forecast_dir`` is the output directory of any earlier forecast job. If
    omitted, a ridge model is fitted per site type.
    """
    date_range = flags.DateRange(start, end)
    if forecast_dir is None:
        values_df = _fit_site_type_forecaster(spark, data_dir, SPLIT_DATE).values(
            date_range
        )
    else:
        stores_df = spark.read.parquet(f"{forecast_dir}/store_outlook").select(
            *_SCHEDULE_COLUMNS
        )
        values_df = value_between(
            with_directory(stores_df, Stages(spark, data_dir).directory),
            spark.read.parquet(f"{forecast_dir}/forecast_state"),
            SegmentModels.load(spark, f"{forecast_dir}/forecast_models"),
            date_range,
        )
    return values_df.select(
        STORE, "state", "city", ZIP, "status", "item_value", "store_value"
    )


def flag_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = _PLANNING_MONTH.start,
    end: datetime = _PLANNING_MONTH.end,
    times: float = flags.FlagRule.times,
    amount: float = flags.FlagRule.amount,
    combine: str = flags.FlagRule.combine,
    forecast_dir: str | None = None,
) -> DataFrame:
    """Flag stores whose forecast loss far exceeds the lowest in their ZIP code.

    Returns every store with a ZIP code and a forecast loss. The thresholds for ``flagged`` are
    ``times`` the ZIP code's lowest loss and ``amount`` dollars above that loss. ``combine`` sets
    whether both (the default) or either must be met.
    """
    rule = flags.FlagRule(times, amount, combine)
    values_df = materialize(
        window_value(spark, data_dir, start=start, end=end, forecast_dir=forecast_dir)
    )
    return flags.flag_outliers(values_df, "item_value", rule)


def region_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = _PLANNING_MONTH.start,
    end: datetime = _PLANNING_MONTH.end,
    forecast_dir: str | None = None,
) -> DataFrame:
    """Roll up forecast store loss between two dates per city, per state and overall."""
    values_df = window_value(
        spark, data_dir, start=start, end=end, forecast_dir=forecast_dir
    )
    return flags.roll_up_by_region(
        values_df, ["state", "city"], ["item_value", "store_value"]
    )


def flag_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = _HELD_OUT_MONTH.start,
    end: datetime = _HELD_OUT_MONTH.end,
    split_date: datetime = SPLIT_DATE,
) -> DataFrame:
    """Compare store flags based on forecast loss and on actual loss over held-out dates."""
    date_range = flags.DateRange(start, end)
    forecaster = _fit_site_type_forecaster(spark, data_dir, split_date)
    values_df = (
        forecaster.backtest()
        .filter(date_range.holds(VISIT) & F.isnotnull("predicted"))
        .groupBy(STORE)
        .agg(
            date_range.total("predicted", VISIT).alias("forecast_value"),
            date_range.total("actual", VISIT).alias("actual_value"),
        )
    )
    values_with_zip_df = (
        forecaster.stores.select(STORE, ZIP)
        .filter(F.isnotnull(ZIP))
        .join(values_df, STORE)
    )
    return flags.compare_flags(
        materialize(values_with_zip_df),
        "forecast_value",
        "actual_value",
        flags.FlagRule(),
    )


def flag_bias_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = _PLANNING_MONTH.start,
    end: datetime = _PLANNING_MONTH.end,
) -> DataFrame:
    """Audit store flags and forecast errors for bias against lower-income or denser areas.

    Stores with a forecast value and a ZIP code are bucketed into quintiles by each of income,
    unemployment, food access and density. ``mean_error`` is predicted minus actual loss, averaged
    over their backtest visits.
    """
    forecaster = _fit_site_type_forecaster(spark, data_dir, SPLIT_DATE)
    stages = Stages(spark, data_dir)
    values_df = forecaster.values(flags.DateRange(start, end)).filter(
        F.col("status") == VALUED
    )
    values_df = materialize(
        values_df.filter(F.isnotnull(ZIP)).select(STORE, ZIP, "item_value")
    )
    flags_df = flags.flag_outliers(values_df, "item_value", flags.FlagRule()).select(
        STORE, "flagged"
    )
    errors_df = (
        forecaster.backtest()
        .groupBy(STORE)
        .agg(
            F.expr("sum(predicted - actual) AS error"),
            F.count("predicted").alias("tests"),
        )
    )
    stores_df = values_df.join(flags_df, STORE, "left").join(errors_df, STORE, "left")
    area_metrics_df = build_area_metrics(
        *stages.zip_sources, income_by_zip(stages.table("zip_income"))
    )
    enriched_df = join_by_zip(
        stores_df.withColumn(ZIP, zip_to_int(ZIP)), area_metrics_df
    )
    return flags.flag_rates_by_quantile(enriched_df, _AUDITED_METRICS)


def stage_with_cluster_labels(
    stages: Stages, clusters: StoreClusters, split_date: datetime
) -> tuple[DataFrame, DataFrame]:
    """Materialize all store profiles and forecast rows with cluster labels (null if unassigned)."""
    stores_df = materialize(
        stages.stores.join(clusters.stores.select(STORE, CLUSTER), STORE, "left")
    )
    return stores_df, materialize(
        stages.forecast_rows(stores_df, CLUSTER, split_date=split_date)
    )


def _fit_site_type_forecaster(
    spark: SparkSession, data_dir: str, split_date: datetime
) -> Forecaster:
    stages = Stages(spark, data_dir, keep_visits=True)
    features_df = materialize(
        stages.forecast_rows(stages.listed_stores, SITE_TYPE, split_date=split_date)
    )
    models = STORE_LOSS.measures_only().fit(
        training_rows(features_df), SITE_TYPE, Ridge()
    )
    return Forecaster(stages.listed_stores, features_df, models)


def _build_visit_stages(spark: SparkSession, data_dir: str) -> Stages:
    return Stages(spark, data_dir, keep_visits=True, account_shares=True)


def _fit_cluster_forecaster(
    stages: Stages, learners: Learners, split_date: datetime, output_path: str
) -> Forecaster:
    stores_df = stages.clusters().save(f"{output_path}/store_clusters").stores
    features_df = materialize(
        stages.forecast_rows(stores_df, CLUSTER, split_date=split_date)
    )
    return Forecaster(
        stores_df,
        features_df,
        STORE_LOSS.fit(training_rows(features_df), CLUSTER, learners),
    )
