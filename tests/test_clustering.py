import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from storeloss.operators import clustering
from storeloss.operators.batches import REDUCE_FAN_IN, aggregate_batches
from storeloss.operators.clustering import KMeans, nearest_centre
from storeloss.operators.moments import Moments, column_distances
from storeloss.operators.segments import StoreFeatureSpace
from storeloss.operators.silhouette import Silhouette
from tests import brute_force
from tests.support import make_df, to_pandas, values

CENTRES = np.array([[0, 0, 0], [4, 1, 0], [8, 0, 5], [12, 9, 9]])


@pytest.fixture(scope="module")
def blobs(spark):
    """Overlapping, imbalanced Gaussian clusters in which a third of the points are identical."""
    rng = np.random.default_rng(1)
    labels = rng.choice(4, 3000, p=[0.6, 0.25, 0.12, 0.03])
    points = CENTRES[labels] + rng.normal(size=(3000, 3))
    points[:1000], labels[:1000] = CENTRES[0], 0
    return (
        points,
        labels,
        make_df(spark, row_id=np.arange(3000), point=points.tolist(), blob=labels),
    )


def test_kmeans_converges_on_full_dataset(blobs):
    points, _, df = blobs
    centres = KMeans(df, "row_id").fit([4])[4]
    labelled_df = df.withColumn(
        "label", nearest_centre(F.col("point"), centres)["label"]
    )
    brute_force.assert_converged(points, values(labelled_df, "label"), 4)
    np.testing.assert_allclose(centres, CENTRES, atol=0.35)


def test_kmeans_finds_small_outlier_cluster_in_large_dataset(spark):
    df = spark.range(120_000).selectExpr(
        "id", "array(if(id < 3, 900, id % 2 * 5) + sin(id), cos(id)) AS point"
    )
    np.testing.assert_allclose(KMeans(df, "id").fit([3])[3][:, 0], [0, 5, 900], atol=1)


def test_kmeans_raises_when_not_converged(blobs):
    with pytest.raises(RuntimeError, match="settle"):
        KMeans(blobs[-1], "row_id", restarts=1, max_passes=1).fit([7])


def test_shared_kmeans_passes_match_mllib_with_fewer_jobs(spark, blobs, monkeypatch):
    def fit_and_count_jobs(job_group):
        spark.sparkContext.setJobGroup(job_group, job_group)
        try:
            centres = KMeans(blobs[-1], "row_id").fit([10])[10]
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return centres, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    shared_centres, shared_job_count = fit_and_count_jobs("shared passes")
    monkeypatch.setattr(clustering, "_SEPARATE_PASSES", 10_000)
    separate_centres, separate_job_count = fit_and_count_jobs("separate passes")
    np.testing.assert_allclose(shared_centres, separate_centres, atol=1e-12)
    assert shared_job_count < 0.9 * separate_job_count


def test_clusters_do_not_depend_on_row_order(blobs):
    *_, df = blobs
    shuffled_df = df.repartition(5).sortWithinPartitions(F.desc("row_id"))
    np.testing.assert_allclose(
        *(KMeans(input_df, "row_id").fit([7])[7] for input_df in (df, shuffled_df))
    )


def test_sweep_caps_k_at_distinct_point_count(spark):
    stores_df = make_df(spark, address1=list("abcd"), x=[0.0, 2.0, 10.0, 12.0])
    sweep = StoreFeatureSpace(stores_df, ["x"]).sweep(range(1, 13))
    unscaled_errors = {k: error * 26 for k, error in sweep.squared_errors.items()}
    assert unscaled_errors == pytest.approx({1: 104, 2: 4, 3: 2, 4: 0})
    assert (sweep.best, sweep.silhouettes[2], sweep.silhouettes[4]) == (
        2,
        pytest.approx(0.797980),
        0,
    )


def test_exact_silhouette_matches_brute_force(blobs):
    points, labels, df = blobs
    actual = values(Silhouette(df, "row_id", ["blob"]).exact(), "silhouette")
    np.testing.assert_allclose(
        actual, brute_force.silhouettes(points, labels), atol=1e-12
    )


def test_identical_points_have_zero_silhouette(spark):
    df = make_df(
        spark, row_id=[0, 1, 2, 3], point=[[0.1, 0.7]] * 4, kind=["a", "a", "b", None]
    )
    scores_df = Silhouette(df, "row_id", ["kind"]).exact()
    actual = scores_df.select(
        "row_id", "own_distance", "other_distance", "silhouette"
    ).collect()
    assert sorted(actual) == [(0, 0, 0, 0), (1, 0, 0, 0), (2, None, 0, 0)]


def test_sampled_silhouettes_are_accurate_and_deterministic(blobs):
    points, labels, df = blobs
    exact = brute_force.silhouettes(points, labels)
    silhouette = Silhouette(df, "row_id", ["blob"])
    estimated_mean = silhouette.estimate_means(probes=1000)["blob"]
    assert 0 < abs(estimated_mean - exact.mean()) < 0.02
    repartitioned = Silhouette(df.repartition(3), "row_id", ["blob"])
    assert repartitioned.estimate_means(probes=1000)["blob"] == pytest.approx(
        estimated_mean
    )

    for row in silhouette.estimate_by_group(probes=400).collect():
        scores = exact if row.level == "all" else exact[labels == int(row.blob)]
        assert (row.stores, row.silhouette) == (
            len(scores),
            pytest.approx(scores.mean(), abs=0.02),
        )


def test_column_distances(spark):
    df = make_df(spark, c=[2, 0], a=[1, 0], b=[0, 1], zero=[0, 0])
    actual = to_pandas(column_distances(df, df.columns)).set_index(
        ["feature_a", "feature_b"]
    )
    np.testing.assert_allclose(actual.loc["a", "b"], [1, 2**0.5, 2])
    np.testing.assert_allclose(actual.loc["a", "c"], [0, 1, 0])
    np.testing.assert_allclose(actual.loc["c", "zero"], [np.nan, 2, np.nan])


def test_correlation_is_null_for_large_constant_but_not_near_constant_column(spark):
    df = spark.range(5000).selectExpr(
        "id % 2 AS a", "50000.1D AS flat", "5e4 + id % 2 / 1e3 AS near"
    )
    actual = {
        row[:2]: row.correlation_distance
        for row in column_distances(df, df.columns).collect()
    }
    assert actual == {
        ("a", "flat"): None,
        ("a", "near"): pytest.approx(0, abs=1e-9),
        ("flat", "near"): None,
    }


def test_merged_moments_are_numerically_stable_with_large_mean():
    matrix = 1e9 + np.random.default_rng(0).normal(size=(900, 2))
    merged = (
        Moments.of(matrix[:1]) + Moments.of(matrix[1:300]) + Moments.of(matrix[300:])
    )
    np.testing.assert_allclose(
        merged.scatter / 900, np.cov((matrix - 1e9).T, bias=True), atol=1e-6
    )


def test_aggregate_batches_merges_more_partitions_than_fan_in(spark):
    df = spark.range(1000, numPartitions=REDUCE_FAN_IN + 1)
    totals = aggregate_batches(
        df, lambda batch: ((n % 2, n) for n in batch["id"].to_pylist())
    )
    assert totals == {0: 249_500, 1: 250_000}


@pytest.mark.parametrize(("tasks", "levels"), [(3, 1), (REDUCE_FAN_IN + 1, 2)])
def test_aggregate_batches_uses_tree_aggregate(spark, monkeypatch, tasks, levels):
    depths = []
    original_tree_aggregate = RDD.treeAggregate

    def tree_aggregate_spy(*args, depth):
        depths.append(depth)
        return original_tree_aggregate(*args, depth=depth)

    monkeypatch.setattr(RDD, "treeAggregate", tree_aggregate_spy)
    df = spark.range(50, numPartitions=tasks)
    assert aggregate_batches(df, lambda batch: [("rows", len(batch))]) == {"rows": 50}
    assert depths == [levels]


def test_aggregate_batches_returns_empty_dict_for_empty_input(spark):
    for df in (spark.range(0), spark.range(9).where("id > 9")):
        assert aggregate_batches(df, lambda batch: [("rows", len(batch))]) == {}
