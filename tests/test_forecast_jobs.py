from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from storeloss.columns import VALUE_RATE
from storeloss.plans import forecasts, items
from tests import brute_force
from tests.brute_force import LAG1, LAG2, rms
from tests.support import assert_frames_equal, sql_reference, to_pandas


@pytest.fixture(scope="session")
def ridge(data_dir):
    return brute_force.StoreRidge(data_dir)


def errors_by_horizon(backtest, segment_col):
    errors = backtest.assign(
        model=backtest.predicted - backtest.actual,
        naive=backtest.naive - backtest.actual,
    )
    errors[["model", "naive"]] = errors[["model", "naive"]].abs()
    return errors.groupby(["horizon", segment_col], as_index=False).agg(
        stores=("model", "size"),
        model_mae=("model", "mean"),
        naive_mae=("naive", "mean"),
        model_rmse=("model", rms),
        naive_rmse=("naive", rms),
    )


def is_flagged(stores, value_col):
    positive_loss = stores[value_col].where(stores[value_col] > 1e-9)
    zip_min_loss = positive_loss.groupby(stores.zip_code).transform("min")
    return (positive_loss >= 4 * zip_min_loss) & (positive_loss - zip_min_loss >= 100)


def expected_may_values(ridge):
    forecast = ridge.forecast(until=datetime(2018, 6, 1))
    may_forecast = forecast.query("'2018-05-01' <= pred_date <= '2018-05-31'")
    stores = ridge.stores.join(
        30 * may_forecast.groupby("address1").forecast.mean().rename("item_value"),
        on="address1",
    )
    stores["store_value"] = stores.item_value * stores.avg_upc_per_visit
    status_masks = {
        "no_history": ~stores.address1.isin(ridge.rows.address1),
        "no_model": ~stores.site_type.isin(ridge.models),
        "no_cadence": stores.days_between_visits == 0,
        "no_visit": stores.item_value.isna(),
    }
    stores["status"] = np.select(
        list(status_masks.values()), list(status_masks), "valued"
    )
    return stores[
        ["address1", "state", "city", "zip_code", "status", "item_value", "store_value"]
    ]


def test_forecast_is_recursive_and_writes_wide_table(spark, data_dir, ridge, tmp_path):
    expected = ridge.forecast()
    assert expected.forecast.isna().any()
    assert_frames_equal(
        forecasts.store_ridge_forecast(spark, data_dir, output_dir=str(tmp_path)),
        expected,
    )

    period3_df = spark.read.parquet(f"{tmp_path}/store_forecast").selectExpr(
        "address1",
        "period3_pred_date AS pred_date",
        f"period3_forc_{VALUE_RATE}_per_item AS forecast",
    )
    assert_frames_equal(period3_df, expected[expected.period == 3][period3_df.columns])


def test_one_step_errors_use_observed_lags(spark, data_dir, ridge):
    holdout = ridge.held_out
    predicted = [ridge.predict(row) for row in holdout.to_dict("records")]
    scored = holdout.assign(
        actual=holdout[VALUE_RATE], naive=holdout[LAG1], predicted=predicted
    )
    assert_frames_equal(
        forecasts.one_step_error_report(spark, data_dir),
        brute_force.error_report(scored),
    )


def test_backtest_does_not_leak_holdout_targets(spark, data_dir, ridge):
    expected = ridge.backtest()
    assert expected.horizon.max() == 12
    assert_frames_equal(forecasts.store_ridge_backtest(spark, data_dir), expected)


def test_errors_per_horizon(spark, data_dir, ridge):
    expected = errors_by_horizon(ridge.backtest(), "site_type")
    assert_frames_equal(forecasts.horizon_errors(spark, data_dir), expected)


def test_improvement_weights_site_types_by_total_holdout_visits(spark, data_dir, ridge):
    errors = errors_by_horizon(ridge.backtest(), "site_type")
    errors = errors.eval(
        "decrease = naive_mae - model_mae\nrelative_decrease = decrease / naive_mae"
    )
    weights = ridge.held_out.site_type.value_counts()

    def weighted_mean(df, metric):
        row_weights = df.site_type.map(weights)
        return (df[metric] * row_weights).groupby(
            df.horizon
        ).sum() / row_weights.groupby(df.horizon).sum()

    means = {
        name: weighted_mean(errors, name)
        for name in ("model_mae", "naive_mae", "decrease")
    }
    means["relative_decrease"] = weighted_mean(
        errors[errors.naive_mae > 0], "relative_decrease"
    )
    expected = pd.DataFrame(means).reset_index()
    expected["monthly_value"] = expected.decrease * 30 * len(ridge.stores)
    assert_frames_equal(forecasts.horizon_improvement(spark, data_dir), expected)


def test_window_value_keeps_every_store(spark, data_dir, ridge):
    assert_frames_equal(
        forecasts.window_value(spark, data_dir), expected_may_values(ridge)
    )


def test_stores_are_flagged_relative_to_zip_code_minimum(spark, data_dir, ridge):
    stores_with_loss = (
        expected_may_values(ridge).dropna(subset="zip_code").query("item_value > 0")
    )
    expected = stores_with_loss.assign(
        area_lowest=stores_with_loss.groupby("zip_code").item_value.transform("min"),
        flagged=is_flagged(stores_with_loss, "item_value"),
    ).eval(
        "times_lowest = item_value / area_lowest\nabove_lowest = item_value - area_lowest"
    )
    assert expected.flagged.any()
    result = forecasts.flag_stores(spark, data_dir)
    assert_frames_equal(result, expected[result.columns])


def test_region_totals_roll_up_at_every_level(spark, data_dir, ridge):
    stores = expected_may_values(ridge).fillna({"state": "unknown", "city": "unknown"})
    rollup_levels = [
        stores.assign(level="city"),
        stores.assign(level="state", city="all"),
        stores.assign(level="all", state="all", city="all"),
    ]
    regions = pd.concat(rollup_levels).groupby(["level", "state", "city"])
    expected = regions[["item_value", "store_value"]].sum(min_count=1)
    expected = expected.assign(
        stores=regions.size(), forecast_stores=regions.item_value.count()
    )
    assert_frames_equal(
        forecasts.region_forecast(spark, data_dir), expected.reset_index()
    )


def test_bias_audit_bins_valued_stores_by_area_metric_quintile(spark, data_dir, ridge):
    stores = expected_may_values(ridge).dropna(subset=["zip_code", "item_value"])
    stores["flagged"] = is_flagged(stores, "item_value")
    stores = stores[["address1", "flagged"]].merge(
        sql_reference(data_dir, "store_area_figures")
    )
    errors = ridge.backtest().eval("error = predicted - actual")
    expected = []
    for metric in ("avg_income", "unemp_rate", "fd_ratio", "dens_sq_mile"):
        quintiles = (
            1 + 5 * (stores[metric].rank(method="min") - 1) // stores[metric].count()
        )
        expected += [
            (
                metric,
                int(quintile),
                group[metric].min(),
                group[metric].max(),
                len(group),
                group.flagged.sum(),
            )
            + (group.flagged.mean(), group.flagged.mean() / stores.flagged.mean())
            + (errors.error[errors.address1.isin(group.address1)].mean(),)
            for quintile, group in stores.groupby(quintiles.fillna(0))
        ]
    result = forecasts.flag_bias_audit(spark, data_dir)
    assert_frames_equal(result, pd.DataFrame(expected, columns=result.columns))


def test_flag_backtest_compares_predicted_and_actual_flags(spark, data_dir, ridge):
    february_by_store = (
        ridge.backtest()
        .query("'2018-02-01' <= visit_date <= '2018-02-28'")
        .groupby("address1")
    )
    totals = 27 * february_by_store.agg(
        forecast_value=("predicted", "mean"), actual_value=("actual", "mean")
    )
    stores = (
        ridge.stores[["address1", "zip_code"]]
        .dropna()
        .join(totals, on="address1", how="inner")
    )
    predicted = is_flagged(stores, "forecast_value")
    actual = is_flagged(stores, "actual_value")
    stores["outcome"] = np.select(
        [predicted & actual, predicted, actual], ["hit", "false_alarm", "miss"], "quiet"
    )
    assert stores.outcome.nunique() > 1
    assert_frames_equal(forecasts.flag_backtest(spark, data_dir), stores)


def test_cluster_backtest_is_recursive_and_writes_error_metrics(
    spark, data_dir, tmp_path
):
    result = to_pandas(
        forecasts.backtest_store_forecast(spark, data_dir, output_dir=str(tmp_path))
    )
    result = result.sort_values(["address1", "horizon"], ignore_index=True)
    holdout = sql_reference(data_dir, "forecast_input").query("split == 'test'")
    holdout = (
        holdout.sort_values(["address1", "visit_date"])
        .groupby("address1")
        .head(12)
        .reset_index()
    )

    is_first_step = result.horizon == 1
    previous_step = result.groupby("address1").shift()
    expected = holdout[["address1", "visit_date"]].assign(
        horizon=holdout.groupby("address1").cumcount() + 1,
        actual=holdout[VALUE_RATE],
        naive=holdout.groupby("address1")[LAG1].transform("first"),
        lag1=holdout[LAG1].where(is_first_step, previous_step.predicted),
        lag2=holdout[LAG2].where(is_first_step, previous_step.lag1),
    )
    assert_frames_equal(result[expected.columns], expected)

    new_stores = (
        sql_reference(data_dir, "store_profiles")
        .query("first_visit >= '2017-12-01'")
        .address1
    )
    assert (result.cluster.isna() == result.address1.isin(new_stores)).all()
    scored = result.dropna(subset="predicted")
    assert rms(scored.predicted - scored.actual) <= 1.1 * rms(
        scored.naive - scored.actual
    )
    assert_frames_equal(
        spark.read.parquet(f"{tmp_path}/horizon_errors"),
        errors_by_horizon(scored, "cluster"),
    )
    assert spark.read.parquet(f"{tmp_path}/horizon_improvement").count() == 12


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (forecasts.forecast_store_loss, {}),
        (forecasts.forecast_store_loss, {"presets": True}),
    ],
)
def test_mlp_forecasts_cover_every_store_with_visit_state(
    spark, supplied, job, settings
):
    result = to_pandas(job(spark, supplied, **settings))
    ridge_forecast = brute_force.StoreRidge(supplied).forecast()
    join_keys = ["address1", "period", "pred_date"]
    assert_frames_equal(result[join_keys], ridge_forecast[join_keys])
    has_state = result.address1.isin(
        sql_reference(supplied, "latest_visit_state").address1
    )
    assert (np.isfinite(result.forecast) == has_state).all()
    joined = result.merge(ridge_forecast, on=join_keys).query("period == 1")
    assert joined.forecast_x.corr(joined.forecast_y) > 0.7


def test_window_value_reuses_saved_forecast(spark, awkward, tmp_path):
    forecasts.store_ridge_forecast(spark, awkward, output_dir=str(tmp_path))
    result = forecasts.window_value(spark, awkward, forecast_dir=str(tmp_path))
    assert_frames_equal(result, expected_may_values(brute_force.StoreRidge(awkward)))
