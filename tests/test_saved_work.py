"""Tests for jobs that reuse artifacts saved by a previous run."""

import numpy as np
import pandas as pd
import pytest

from storeloss.columns import STORE_NUMERIC_FEATURES
from storeloss.models.tasks import Task
from storeloss.operators.clustering import KMeans
from storeloss.plans import features, forecasts
from tests.brute_force import LAG1, rms, z_scores
from tests.support import assert_frames_equal, sql_reference, to_pandas


def forbid_fitting(monkeypatch):
    monkeypatch.delattr(Task, "fit")
    monkeypatch.delattr(KMeans, "fit")


def test_saved_models_reproduce_forecast_without_refitting(
    spark, awkward, tmp_path, monkeypatch
):
    expected = forecasts.forecast_store_loss(spark, awkward, output_dir=str(tmp_path))
    forbid_fitting(monkeypatch)
    result = forecasts.forecast_from_saved_models(
        spark, awkward, model_dir=str(tmp_path)
    )
    assert_frames_equal(result.where("NOT new_store").drop("new_store"), expected)


def test_existing_stores_keep_cluster_and_new_stores_use_nearest_centroid(
    spark, supplied, tmp_path
):
    result = forecasts.forecast_from_saved_models(
        spark, supplied, output_dir=str(tmp_path)
    )
    saved = to_pandas(spark.read.parquet(f"{tmp_path}/first_run/store_clusters"))
    stores = sql_reference(supplied, "store_profiles")
    assert saved.last_visit.max() < pd.Timestamp("2017-12-01")

    centroids = (
        z_scores(saved, saved, STORE_NUMERIC_FEATURES)
        .groupby(saved.cluster)
        .mean()
        .to_numpy()
    )
    points = z_scores(stores, saved, STORE_NUMERIC_FEATURES).to_numpy()
    nearest_cluster = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    expected = stores[["address1"]].assign(new_store=stores.first_visit >= "2017-12-01")
    saved_cluster = stores.address1.map(saved.set_index("address1").cluster)
    expected["cluster"] = saved_cluster.where(
        ~expected.new_store, nearest_cluster
    ).astype(int)
    assert expected.new_store.any()
    assert_frames_equal(result.where("period = 5").select(*expected.columns), expected)

    state = sql_reference(supplied, "latest_visit_state")[["address1", "lag1", "lag2"]]
    assert_frames_equal(
        result.where("period = 1 AND forecast IS NOT NULL").select(*state.columns),
        state,
    )
