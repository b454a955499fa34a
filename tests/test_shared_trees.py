import numpy as np
from pyspark.ml.regression import DecisionTreeRegressor

from storeloss.models import mllib
from storeloss.models.tasks import Task
from storeloss.models.tuning import cross_validate


def test_trees_differing_only_in_depth_share_fit_without_changing_scores(
    spark, monkeypatch
):
    df = spark.range(300).selectExpr("id", "sin(id) AS x", "cos(2 * id) + id % 3 AS y")
    trees = [DecisionTreeRegressor(maxDepth=depth, seed=1) for depth in (0, 4, 2)]
    trees.append(DecisionTreeRegressor(maxDepth=1, minInstancesPerNode=50, seed=1))
    original_fitted, fitted_depths = mllib._fitted, []

    def record_fit(data, fit, estimator):
        fitted_depths.append(estimator.getMaxDepth())
        return original_fitted(data, fit, estimator)

    monkeypatch.setattr(mllib, "_fitted", record_fit)
    with Task("y", "x", ("x",), (), ("id",)).folded(df, None, 2) as data:
        (shared_scores,) = cross_validate(data, trees).values()
        assert sorted(fitted_depths) == [1, 1, 4, 4]
        monkeypatch.setattr(
            mllib.Regressor,
            "share_fits",
            lambda candidates: {k: [k] for k in candidates},
        )
        (separate_scores,) = cross_validate(data, trees).values()
    np.testing.assert_allclose(
        [shared_scores[tree] for tree in trees],
        [separate_scores[tree] for tree in trees],
    )
