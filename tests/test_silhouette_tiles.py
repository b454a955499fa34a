import numpy as np
import pytest

from storeloss.operators.silhouette import _sum_distances_by_group


@pytest.mark.parametrize("both_sides", [False, True])
def test_tile_sums_only_requested_sides_and_preserves_precision_for_close_pairs(
    both_sides,
):
    rng = np.random.default_rng(3)
    labels = rng.integers(3, size=900)
    # Three clusters: identical points, a distant low-variance cluster, and a high-variance cluster.
    centroids = np.array([[0.1], [1e4], [0]])
    stddevs = np.array([[0], [1e-6], [1]])
    points = centroids[labels] + stddevs[labels] * rng.normal(size=(900, 4))
    groups = np.column_stack([labels, rng.integers(3, 5, size=900)])
    left, right = np.arange(400), np.arange(400, 900)

    sums = _sum_distances_by_group(points, groups, 5, left, right, both_sides)
    distances = np.linalg.norm(points[left, None] - points[right], axis=2)
    membership = np.eye(5)[groups].sum(axis=1)
    np.testing.assert_allclose(sums[left], distances @ membership[right], rtol=1e-11)
    np.testing.assert_allclose(
        sums[right], both_sides * distances.T @ membership[left], rtol=1e-11
    )
