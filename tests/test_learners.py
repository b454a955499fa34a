"""Test each learner against a reference definition of its expected fit."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from storeloss.models import linear, perceptron
from storeloss.models.linear import Lasso
from storeloss.models.perceptron import Perceptron
from storeloss.models.tasks import Task
from storeloss.models.training import Block, Fit
from storeloss.operators.moments import Moments
from tests.support import make_df, to_pandas


@pytest.fixture
def block():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 30, (300, 3)).astype(float)
    target = (
        np.abs(features[:, 0] - 12) + 5 * (features[:, 1] > 20) + rng.normal(size=300)
    )
    return Block(features, target, np.zeros(300, int))


@pytest.fixture
def data(spark, block):
    columns = dict(zip("abc", block.features.T))
    df = make_df(spark, row_id=np.arange(len(block)), y=block.target, **columns)
    with Task("y", "a", tuple(columns), (), ("row_id",)).folded(
        df, None
    ) as training_data:
        yield training_data


def fit_learners(training_data, *learners, held_out=None):
    fit_specs = [Fit(learner, 0, held_out) for learner in learners]
    return list(map(type(learners[0]).fit_all(training_data, fit_specs).get, fit_specs))


def brute_force_tree(block, weights, max_depth, min_leaf_rows, max_leaves):
    def weighted_sse(indices):
        return (
            weights[indices]
            @ (
                block.target[indices]
                - np.average(block.target[indices], weights=weights[indices])
            )
            ** 2
        )

    def find_best_split(indices, depth):
        candidates = [
            (indices[column <= threshold], indices[column > threshold])
            for column in block.features[indices].T
            for threshold in set(column)
        ]
        candidates = [
            pair
            for pair in candidates
            if min(map(len, pair)) >= min_leaf_rows and depth < max_depth
        ]
        splits = (
            (
                weighted_sse(indices) - weighted_sse(left) - weighted_sse(right),
                left,
                right,
            )
            for left, right in candidates
        )
        return (
            *max(splits, key=lambda split: split[0], default=(0, None, None)),
            indices,
            depth,
        )

    leaves = [find_best_split(np.flatnonzero(weights), 0)]
    while len(leaves) < max_leaves and leaves[-1][0] > 0:
        _, left, right, _, depth = leaves.pop()
        leaves = sorted(
            [
                *leaves,
                find_best_split(left, depth + 1),
                find_best_split(right, depth + 1),
            ],
            key=lambda leaf: leaf[0],
        )
    predictions = np.zeros(len(block))
    for *_, indices, _ in leaves:
        predictions[indices] = np.average(
            block.target[indices], weights=weights[indices]
        )
    return predictions


@pytest.mark.parametrize("activation", ["identity", "logistic", "tanh", "relu"])
def test_network_gradient_matches_finite_differences(activation):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(7, 3))
    target = rng.normal(size=7)
    network = Perceptron((4, 2), activation).untrained(3, Moments.of(target[:, None]))
    network = replace(network, weights=rng.normal(size=len(network.weights)))

    def loss(weights):
        perturbed = replace(network, weights=weights)
        penalty = 0.3 * sum((matrix**2).sum() for matrix, _ in perturbed.layers)
        return (
            ((perturbed.signals(features)[-1][:, 0] - target) ** 2).sum() + penalty
        ) / 14

    deltas = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in deltas
    ]
    np.testing.assert_allclose(
        network.gradient(features, target, 0.3), numerical_gradient, atol=1e-6
    )


def test_long_training_leaves_no_subnormal_numbers(block):
    scaled_block = replace(block, features=np.float32((block.features - 15) / 9))
    learner = Perceptron((20, 20), alpha=1.0, learning_rate=0.01)
    network = learner.untrained(3, Moments.of(scaled_block.target[:, None]))
    optimizer = perceptron._OptimizerState(network, np.zeros_like(network.weights))
    state = optimizer.continued(learner, scaled_block, 6000)
    assert np.abs(state[state != 0]).min() >= np.finfo(np.float32).tiny
    errors = (
        replace(network, weights=state[0]).predict(scaled_block.features)
        - scaled_block.target
    )
    assert errors.std() < 0.4 * scaled_block.target.std()


def test_gradient_buffer_is_reused_without_stale_values(block):
    network = Perceptron((4, 2)).untrained(3, Moments.of(block.target[:, None]))
    network = replace(
        network, weights=np.random.default_rng(4).normal(size=len(network.weights))
    )
    buffer = replace(network, weights=np.full_like(network.weights, np.nan))
    for batch in (block[:100], block[100:199]):
        assert (
            network.gradient(batch.features, batch.target, 0.3, out=buffer)
            is buffer.weights
        )
        assert (
            buffer.weights == network.gradient(batch.features, batch.target, 0.3)
        ).all()


@pytest.mark.parametrize("activation", ["identity", "logistic", "tanh", "relu"])
def test_backpropagation_reuses_buffers_across_weight_updates(block, activation):
    rng = np.random.default_rng(4)
    network = Perceptron((400, 400), activation).untrained(
        3, Moments.of(block.target[:, None])
    )
    network, gradients = (
        replace(network, weights=np.float64(network.weights)) for _ in range(2)
    )
    backprop = perceptron._Backpropagation(network, 100, 0.3, gradients)
    backprop.gradient(block[:100].features, block[:100].target)
    for batch in (block[100:200], block[200:]):
        network.weights[:] = rng.normal(size=len(network.weights))
        tracemalloc.start()
        actual = backprop.gradient(batch.features, batch.target)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < backprop.signals[0].nbytes / 2
        assert (actual == network.gradient(batch.features, batch.target, 0.3)).all()


def test_perceptron_rejects_unknown_activation():
    with pytest.raises(ValueError, match="activation"):
        Perceptron(activation="step")


def test_lasso_is_optimal_with_duplicate_and_constant_features(block):
    features = np.column_stack(
        [block.features, block.features[:, 1], np.full(len(block), 0.1)]
    )
    model = Lasso(2.0).solve(Moments.of(np.column_stack([features, block.target])))
    negative_gradient = (block.target - model.predict(features)) @ features / len(block)
    active = model.coefficients != 0
    assert active.any() and not active[-1]
    np.testing.assert_allclose(
        negative_gradient[active], 2 * np.sign(model.coefficients[active])
    )
    assert (np.abs(negative_gradient) <= 2 + 1e-9).all()


def test_lasso_raises_when_not_converged(block, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_SWEEPS", 1)
    with pytest.raises(RuntimeError, match="converge"):
        Lasso(0.01).solve(Moments.of(np.column_stack([block.features, block.target])))
