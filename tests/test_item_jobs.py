import numpy as np
import pandas as pd
import pytest

from storeloss.columns import ITEM_LAGS, ITEM_NUMERIC_FEATURES, UNIT_RATE
from storeloss.models.segmented import SegmentModels
from storeloss.models.tasks import Task
from storeloss.plans import features, items, streams
from tests import brute_force
from tests.support import assert_frames_equal, sql_reference, to_pandas


@pytest.fixture(scope="session")
def ridge(data_dir):
    return brute_force.ItemRidge(data_dir)


def held_out_predictions(ridge):
    holdout = ridge.held_out
    scored = holdout.assign(
        actual=holdout[UNIT_RATE],
        naive=holdout[ITEM_LAGS[0]],
        predicted=ridge.predict(holdout),
    )
    return scored[["row_id", "address1", "site_type", "actual", "naive", "predicted"]]


def test_ridge_coefficients_and_saved_model_predictions_match_reference(
    spark, data_dir, ridge, tmp_path
):
    counts = ridge.training.site_type.value_counts()
    expected = pd.DataFrame(
        {
            "site_type": site_type,
            "term": term,
            "coefficient": coef,
            "train_rows": counts[site_type],
        }
        for site_type, model in ridge.models.items()
        for term, coef in model.items()
    )
    result = to_pandas(
        items.item_ridge_coefficients(spark, data_dir, output_dir=str(tmp_path))
    )
    assert_frames_equal(result, expected)
    assert not result.coefficient.abs().between(0, 1e-8, "neither").any()

    models = SegmentModels.load(spark, f"{tmp_path}/item_models")
    holdout_df = spark.createDataFrame(ridge.held_out.drop(columns="visit_date"))
    scored_df = models.transform(holdout_df).select("row_id", "predicted")
    assert_frames_equal(scored_df, held_out_predictions(ridge)[["row_id", "predicted"]])


def test_holdout_rows_are_scored_by_matching_site_type_model(spark, data_dir, ridge):
    expected = held_out_predictions(ridge)
    assert expected.predicted.isna().any()
    assert_frames_equal(items.item_ridge_predictions(spark, data_dir), expected)


def test_error_report_weights_site_types_by_row_count(spark, data_dir, ridge):
    expected = brute_force.error_report(held_out_predictions(ridge))
    assert_frames_equal(items.item_error_report(spark, data_dir), expected)


def test_planned_visits_list_top_three_items_by_predicted_loss_value(
    spark, data_dir, ridge
):
    planned = brute_force.with_site_type(data_dir, "planned_item_features")
    planned = planned.assign(predicted=ridge.predict(planned).round(12)).sort_values(
        "plan_id"
    )
    visit_keys = ["address1", "visit_date"]
    ranked = (
        planned.dropna(subset=["predicted", "item_id"])
        .drop_duplicates([*visit_keys, "item_id"])
        .eval("predicted_value = predicted * unit_price")
        .sort_values(["predicted_value", "plan_id"], ascending=[False, True])
    )
    expected = ranked.assign(place=ranked.groupby(visit_keys).cumcount() + 1).query(
        "place <= 3"
    )
    result = items.planned_visit_top_items(spark, data_dir)
    assert_frames_equal(result, expected[result.columns])


def test_streaming_predictions_match_batch_for_planned_items(spark, data_dir, ridge):
    planned = brute_force.with_site_type(data_dir, "planned_item_features")
    result = streams.stream_score_planned(spark, data_dir)
    assert_frames_equal(
        result, planned.assign(predicted=ridge.predict(planned))[result.columns]
    )


@pytest.mark.parametrize(
    "job",
    [
        items.predict_item_loss,
        items.predict_item_loss_forest,
        items.predict_item_loss_boosted,
    ],
)
def test_cluster_models_outperform_naive_and_mean_baselines(spark, supplied, job):
    scored = to_pandas(job(spark, supplied))
    assert len(scored) == -(-len(sql_reference(supplied, "item_model_input")) // 5)
    rmse = brute_force.rms(scored.predicted - scored.actual)
    assert np.isfinite(scored.predicted).all()
    assert rmse < 0.9 * brute_force.rms(scored.naive - scored.actual)
    assert rmse < 0.9 * scored.actual.std()


def test_forest_top_features_include_lag_and_exclude_leaky_columns(spark, data_dir):
    top_features = to_pandas(items.forest_top_features(spark, data_dir))
    for _, group in top_features.groupby("cluster"):
        ranked = group.sort_values(["importance", "feature"], ascending=[False, True])
        assert ranked.place.tolist() == [1, 2, 3, 4, 5, 6]
        assert group.feature.is_unique
        assert group.importance.min() >= 0 and group.importance.sum() <= 1 + 1e-9
    assert (
        top_features.feature.isin(ITEM_NUMERIC_FEATURES)
        | top_features.feature.str.match("item_category_|customer_id_")
    ).all()
    assert top_features[top_features.place <= 3].feature.isin(ITEM_LAGS).any()


def test_saved_models_score_planned_items_without_refitting(
    spark, data_dir, tmp_path, monkeypatch
):
    scored = to_pandas(
        items.score_planned_items(spark, data_dir, output_dir=f"{tmp_path}/trained")
    )
    planned = sql_reference(data_dir, "planned_item_features").rename(
        columns={ITEM_LAGS[0]: "naive"}
    )
    common_cols = ["plan_id", "address1", "scorable", "naive"]
    assert_frames_equal(scored[common_cols], planned[common_cols])
    assert (
        scored.predicted.notna() == (scored.scorable & scored.cluster.notna())
    ).all()
    assert scored.predicted.corr(scored.naive) >= 0.6
    assert_frames_equal(spark.read.parquet(f"{tmp_path}/trained/predictions"), scored)

    monkeypatch.delattr(Task, "fit")
    assert_frames_equal(
        items.score_planned_items(spark, data_dir, model_dir=f"{tmp_path}/trained"),
        scored,
    )


def test_stratified_split_is_proportional_and_writes_train_and_test(
    spark, data_dir, tmp_path
):
    result = to_pandas(
        features.split_stratified(spark, data_dir, output_dir=str(tmp_path))
    )
    expected = brute_force.with_site_type(data_dir, "item_model_input")
    expected["stratum"] = expected.site_type.fillna("unknown")
    common_cols = ["row_id", "stratum", "item_category", "visit_date"]
    assert_frames_equal(result[common_cols], expected[common_cols])

    is_test = result.split == "test"
    assert is_test.sum() == -(-len(expected) // 5)
    for _, group in result.groupby("stratum"):
        assert set(group.stratum_test_rows) == {(group.split == "test").sum()}
        assert abs(group.stratum_test_rows.iloc[0] - is_test.mean() * len(group)) < 1
    for group_key in (result.visit_date.dt.to_period("M"), result.item_category):
        fractions = (
            is_test.groupby(group_key)
            .agg(["mean", "size"])
            .query("size >= 2000")["mean"]
        )
        assert fractions.between(0.15, 0.25).all()

    for split in ("train", "test"):
        written_df = spark.read.parquet(f"{tmp_path}/{split}")
        assert {*ITEM_NUMERIC_FEATURES, UNIT_RATE} < set(written_df.columns)
        assert_frames_equal(
            written_df,
            expected[expected.row_id.isin(result.row_id[result.split == split])][
                written_df.columns
            ],
        )


def test_split_dataset_stratifies_by_cluster_and_excludes_leaky_columns(spark, awkward):
    result = to_pandas(features.split_dataset(spark, awkward))
    expected_cols = [
        "row_id",
        *sorted([*ITEM_NUMERIC_FEATURES, "customer_id", "item_category"]),
        UNIT_RATE,
    ]
    assert_frames_equal(
        result.drop(columns=["cluster", "split"]),
        sql_reference(awkward, "item_model_input")[expected_cols],
    )
    for _, group in result.groupby("cluster"):
        assert abs((group.split == "test").sum() - len(group) / 5) < 2
