"""Test that networks train directly on a block without copying it for each fold and pass."""

import tracemalloc

import numpy as np
import pytest

from storeloss.models import perceptron
from storeloss.models.training import Block, Fit
from storeloss.operators.moments import Moments


@pytest.mark.parametrize("held_out", [None, 3])
def test_train_block_allocates_less_than_block_size_and_matches_training_on_copy(
    held_out,
):
    features = np.random.default_rng(2).normal(size=(8000, 80)).astype(np.float32)
    block = Block(features, np.float64(features[:, 0]), np.arange(8000) % 10, 5)
    learner = perceptron.Perceptron((8,))
    network = learner.untrained(80, Moments.of(block.target[:, None]))
    optimizer = perceptron._OptimizerState(network, np.zeros_like(network.weights))

    tracemalloc.start()
    ((_, result),) = perceptron._train_block(
        [(Fit(learner, 0, held_out), optimizer, 300)], 0, block
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < features.nbytes

    validation_set, train_set = perceptron._split_validation_train(
        block.without(held_out)
    )
    assert (result.checked_rows, result.trained_rows) == (
        len(validation_set),
        len(train_set),
    )
    assert result.error == perceptron._squared_error(network, validation_set)
    assert (
        result.state == optimizer.continued(learner, train_set, 300) * len(train_set)
    ).all()
