import numpy as np

from storeloss.operators.silhouette import Silhouette


def test_tiles_are_aggregated_before_exploding_groups(spark):
    points_df = spark.range(115).selectExpr(
        "id", "array(sin(id)) AS point", "id % 23 AS kind"
    )
    result = Silhouette(points_df, "id", ["kind"]).exact()
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.index("posexplode")

    coords = np.sin(np.arange(115))
    labels = np.arange(115) % 23
    membership = labels[:, None] == np.arange(23)
    sums = np.abs(coords[:, None] - coords) @ membership
    expected = np.column_stack(
        [sums[membership] / 4, np.where(membership, np.inf, sums / 5).min(axis=1)]
    )
    actual = sorted(result.select("id", "own_distance", "other_distance").collect())
    np.testing.assert_allclose(np.array(actual)[:, 1:], expected)
