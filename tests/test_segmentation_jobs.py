import numpy as np
import pandas as pd
import pytest

from storeloss.columns import FORECAST_CONTEXT_FEATURES, VALUE_RATE
from storeloss.plans import segmentation
from tests import brute_force
from tests.support import assert_frames_equal, sql_reference, to_pandas


def collect_by_store(df):
    return to_pandas(df).set_index("address1").sort_index()


def store_lasso(data_dir, alpha):
    target = collect_by_store(sql_reference(data_dir, "store_profiles"))[VALUE_RATE]
    points = brute_force.store_points(data_dir, FORECAST_CONTEXT_FEATURES)
    return brute_force.fit_lasso(points, target, alpha).drop("intercept")


@pytest.fixture(scope="session")
def clustered(spark, data_dir):
    return collect_by_store(segmentation.segment_stores(spark, data_dir))


def test_converges_to_four_clusters_ordered_by_ascending_loss(data_dir, clustered):
    brute_force.assert_converged(
        brute_force.store_points(data_dir), clustered.cluster, 4
    )
    assert clustered.groupby("cluster")[VALUE_RATE].mean().is_monotonic_increasing


def test_saved_store_table_is_reused_only_when_requested(spark, awkward, tmp_path):
    def count_clusters(data_dir, **kwargs):
        stores = segmentation.segment_stores(
            spark, data_dir, output_dir=str(tmp_path), **kwargs
        )
        return stores.select("cluster").distinct().count()

    assert count_clusters(awkward, clusters=3, reuse=True) == 3
    assert count_clusters("no such folder", reuse=True) == 3
    assert count_clusters(awkward, clusters=2) == 2


def test_segment_profile_reports_cluster_means(spark, data_dir, clustered):
    result = segmentation.segment_profile(spark, data_dir)
    groups = clustered.groupby("cluster")
    line_share = (
        sql_reference(data_dir, "enrich_visits")
        .address1.map(clustered.cluster)
        .value_counts(True)
    )
    expected = groups.mean(numeric_only=True).assign(
        stores=groups.size(),
        store_share=groups.size() / len(clustered),
        line_share=line_share,
    )
    assert_frames_equal(result, expected.reset_index()[result.columns])


def test_sweep_metrics_match_saved_labels(spark, data_dir, tmp_path):
    result = segmentation.segment_count_sweep(spark, data_dir, output_dir=str(tmp_path))
    points = brute_force.store_points(data_dir)
    expected = pd.DataFrame(
        {
            "k": k,
            "stores": len(points),
            "sse": brute_force.assert_converged(points, labels.cluster, k),
        }
        | {
            "silhouette": (
                brute_force.silhouettes(points, labels.cluster).mean()
                if k > 1
                else None
            )
        }
        for k, labels in collect_by_store(
            spark.read.parquet(f"{tmp_path}/labels")
        ).groupby("k")
    )
    assert expected.k.tolist() == list(range(1, 13))
    assert expected.sse[0] == pytest.approx(6 * len(points))
    assert expected.sse.is_monotonic_decreasing
    assert_frames_equal(
        result, expected.assign(best=expected.index == expected.silhouette.idxmax())
    )


def test_approx_silhouette_is_close_to_exact_means(spark, data_dir):
    exact = sql_reference(data_dir, "site_type_silhouette")
    levels = pd.concat(
        [exact.assign(level="segment"), exact.assign(level="all", site_type="all")]
    )
    expected = levels.groupby(["level", "site_type"]).silhouette.agg(
        stores="size", silhouette="mean"
    )
    assert_frames_equal(
        segmentation.approx_silhouette(spark, data_dir), expected.reset_index()
    )


def test_principal_components_match_svd(spark, data_dir, clustered):
    points = brute_force.store_points(data_dir)
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    expected = clustered[["cluster"]].copy()
    for i, component in enumerate(components[:2], 1):
        expected[f"pc{i}"] = points @ component * np.sign(max(component, key=abs))
        expected[f"pc{i}_variance_share"] = (
            singular_values[i - 1] ** 2 / (singular_values**2).sum()
        )
    assert_frames_equal(
        segmentation.store_principal_components(spark, data_dir), expected.reset_index()
    )


def test_lasso_coefficients_match_gradient_descent(spark, data_dir):
    expected = pd.DataFrame(
        {
            "alpha": alpha,
            "feature": feature,
            "coefficient": coef,
            "selected": abs(coef) >= 1e-6,
        }
        for alpha in (0.001, 0.01, 0.1, 1.0)
        for feature, coef in store_lasso(data_dir, alpha).items()
    )
    result = segmentation.lasso_store_features(spark, data_dir)
    assert_frames_equal(result, expected, ["alpha", "feature"], tolerance=1e-6)


def test_clusters_on_lasso_selected_features(spark, data_dir):
    result = collect_by_store(
        segmentation.segment_on_selected_features(spark, data_dir)
    )
    ((features, k, silhouette),) = (
        result[["features", "k", "silhouette"]].drop_duplicates().values
    )
    selected = [
        name for name, coef in store_lasso(data_dir, 0.1).items() if abs(coef) >= 1e-6
    ]
    assert features.split(",") == sorted([VALUE_RATE, *selected])

    points = brute_force.store_points(data_dir, features.split(","))
    brute_force.assert_converged(points, result.cluster, k)
    assert silhouette == pytest.approx(
        brute_force.silhouettes(points, result.cluster).mean()
    )
