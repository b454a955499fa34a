"""Multilayer perceptron regression, which MLlib does not provide.

Training is data-parallel, using local Adam (Kingma and Ba 2015) with periodic averaging (Stich
2019). The weights and optimiser state are broadcast, updated by mini-batch steps on each block, and
then averaged, weighted by row count. Multiple fits share each scan. 10% of each block is held out
for validation, and the network with the lowest validation loss is kept.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, lru_cache, partial
from itertools import accumulate, batched, pairwise
from math import ceil, inf

import numpy as np

from storeloss.defaults import SEED
from storeloss.models.training import Block, Fit, Learner, TrainingSet
from storeloss.operators.moments import Moments


def _logistic(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


# Each entry pairs an in-place activation function with its derivative, which is computed from the
# activation's output and written to a buffer. The derivative is None if it is always 1.
_ACTIVATIONS = {
    "identity": (lambda x: x, None),
    "logistic": (_logistic, lambda y, out: np.subtract(y, np.square(y, out), out)),
    "tanh": (
        lambda x: np.tanh(x, x),
        lambda y, out: np.subtract(1, np.square(y, out), out),
    ),
    "relu": (
        lambda x: np.maximum(x, _constant_array(x.shape, 0, x.dtype), out=x),
        lambda y, out: np.copyto(
            out, np.greater(y, _constant_array((), 0, y.dtype)).view(np.uint8)
        ),
    ),
}

_CACHE_LINE_BYTES = 64

_BATCH_ROWS = 100
_VALIDATION_FRACTION = 0.1
# Average often early on, while the weights change quickly. The interval doubles up to a limit.
_INITIAL_STEPS = 25
_MAX_STEPS = 400
# Small networks are trained in groups, provided their arrays fit in the CPU cache.
_MAX_WEIGHTS_PER_GROUP = 20_000
_MAX_NETWORKS_PER_GROUP = 4

# The L2 penalty keeps shrinking the weights of inactive units. After a few thousand steps, they and
# their gradients would become subnormal floats, which are much slower to compute with. Values far
# too small to affect a prediction are therefore flushed to zero every few steps. The thresholds
# apply to the weights and to Adam's first and second moments, respectively.
_STEPS_PER_CLEARING = 16
_LEAST_WEIGHT = 1e-12
_LEAST_DRIFT = 1e-20
_LEAST_SPREAD = 1e-32


@dataclass(frozen=True, eq=False)
class Network:
    """A feedforward network with a flat weight array. The last layer outputs the target z-score."""

    widths: np.ndarray
    weights: np.ndarray
    activation: str
    target_mean: float
    target_deviation: float

    @cached_property
    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each layer's weight matrix and bias vector, as views into ``weights``."""
        layers, offset = [], 0
        for fan_in, fan_out in pairwise(self.widths.tolist()):
            layer = self.weights[offset : offset + (fan_in + 1) * fan_out].reshape(
                -1, fan_out
            )
            layers.append((layer[:-1], layer[-1]))
            offset += layer.size
        return layers

    def signals(self, features: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the input followed by each layer's activations."""
        activate, _ = _ACTIVATIONS[self.activation]
        activations = [features]
        for matrix, bias in self.layers:
            z = activations[-1] @ matrix
            z += bias
            activations.append(
                z if len(activations) == len(self.layers) else activate(z)
            )
        return activations

    def predict(self, features: np.ndarray) -> np.ndarray:
        z_scores = self.signals(features)[-1][:, 0].astype(np.float64)
        return z_scores * self.target_deviation + self.target_mean

    def z_scores(self, target: np.ndarray) -> np.ndarray:
        """Standardise the target to match the scale of the output layer."""
        return (target - self.target_mean) / (self.target_deviation or 1.0)

    def gradient(
        self,
        features: np.ndarray,
        targets: np.ndarray,
        alpha: float,
        out: "Network | None" = None,
    ) -> np.ndarray:
        """Compute the gradient of the L2-regularised loss for standardised ``targets``.

        The loss is ``(sum(errors**2) + alpha * sum(weights**2)) / (2 * n)`` for ``n`` rows. Biases
        are not penalised. If ``out`` is given, the gradient is written to its weights so that one
        buffer can be reused across steps.
        """
        out = out or replace(self, weights=np.empty_like(self.weights))
        return _Backpropagation(self, len(targets), alpha, out).gradient(
            features, targets
        )


class _Backpropagation:
    """Computes :meth:`Network.gradient` for batches of size ``rows`` as the weights are updated.

    Buffers and views are preallocated, because batches are so small that allocating them at each
    step would take a third of the run time.
    """

    def __init__(self, network: Network, rows: int, alpha: float, out: Network):
        dtype = network.weights.dtype
        self.network = network
        self.out = out
        self.activate, self.slope = _ACTIVATIONS[network.activation]
        self.ones = _constant_array((rows,), 1, dtype)
        self.rows = _constant_array((), rows, dtype)
        zeros = [np.zeros((rows, width), dtype) for width in network.widths[1:]]
        self.signals = list(map(_aligned_copy, zeros))
        self.errors = list(map(_aligned_copy, zeros))
        buffers = {array.shape: _aligned_copy(array) for array in zeros}
        decay_rates = replace(
            network, weights=_aligned_copy(np.zeros_like(network.weights))
        )
        for matrix, _ in decay_rates.layers:
            matrix[:] = alpha / rows
        self.rates = decay_rates.weights
        self.penalty = _aligned_copy(decay_rates.weights)
        self.forward = [
            (*layer, activation)
            for layer, activation in zip(network.layers, self.signals)
        ]
        backprop_layers = zip(
            self.signals, self.errors, network.layers[1:], out.layers[1:]
        )
        self.backward = [
            (
                activation,
                activation.T,
                buffers[activation.shape],
                delta,
                matrix.T,
                *grads,
            )
            for activation, delta, (matrix, _), grads in reversed(list(backprop_layers))
        ]

    def gradient(self, features: np.ndarray, targets: np.ndarray) -> np.ndarray:
        activation = features
        output = self.signals[-1]
        delta = self.errors[-1]
        for matrix, bias, z in self.forward:
            activation.dot(matrix, z)
            z += bias
            activation = z if z is output else self.activate(z)
        np.subtract(output, targets[:, None], delta)
        delta /= self.rows
        for (
            activation,
            activation_t,
            buffer,
            prev_delta,
            matrix_t,
            matrix_grad,
            bias_grad,
        ) in self.backward:
            activation_t.dot(delta, matrix_grad)
            self.ones.dot(delta, bias_grad)
            delta = delta.dot(matrix_t, prev_delta)
            if self.slope:
                self.slope(activation, buffer)
                delta *= buffer
        matrix_grad, bias_grad = self.out.layers[0]
        features.T.dot(delta, matrix_grad)
        self.ones.dot(delta, bias_grad)
        np.multiply(self.network.weights, self.rates, self.penalty)
        return np.add(self.out.weights, self.penalty, self.out.weights)


@dataclass(frozen=True)
class Perceptron(Learner):
    """A multilayer perceptron with the given hidden layers and an L2 penalty of ``alpha``.

    After ``warm_up_steps``, early stopping ends training once the validation loss has not improved
    by ``tolerance``, as a fraction of the target variance, for ``patience`` epochs.
    """

    hidden_layers: tuple[int, ...] = (100,)
    activation: str = "relu"
    alpha: float = 0.0001
    learning_rate: float = 0.001
    max_passes: int = 100
    warm_up_steps: int = 150
    patience: int = 10
    tolerance: float = 1e-4
    seed: int = SEED

    fits_at_once = 192

    def __post_init__(self):
        if self.activation not in _ACTIVATIONS:
            raise ValueError(f"activation must be one of {', '.join(_ACTIVATIONS)}.")

    @property
    def shape(self) -> str:
        """A label for the hidden layers: '4x50' for four of 50 units, '100-20' for mixed widths."""
        widths = self.hidden_layers
        return (
            f"{len(widths)}x{widths[0]}"
            if len(set(widths)) == 1
            else "-".join(map(str, widths))
        )

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> dict[Fit, Network]:
        runs = {fit: _TrainingRun(data, fit) for fit in fits}
        while active_runs := [
            (fit, run) for fit, run in runs.items() if not run.finished
        ]:
            requests = [
                (fit, run.descent, run.next_steps()) for fit, run in active_runs
            ]
            for i, result in _train_blocks(data, requests).items():
                active_runs[i][1].advance(result)
        return {fit: run.best for fit, run in runs.items()}

    def untrained(self, num_features: int, target_stats: Moments) -> Network:
        """Create a network that initially predicts the target mean.

        Hidden layers use Glorot uniform initialisation (Glorot and Bengio, 2010).
        """
        widths = np.array([num_features, *self.hidden_layers, 1])
        weights = np.zeros(((widths[:-1] + 1) * widths[1:]).sum(), np.float32)
        std = np.sqrt(target_stats.scatter.item() / target_stats.count)
        network = Network(
            widths, weights, self.activation, target_stats.mean.item(), float(std)
        )
        rng = np.random.default_rng(self.seed)
        for layer_index, (matrix, bias) in enumerate(network.layers[:-1]):
            bound = np.sqrt(6 / sum(matrix.shape))
            matrix[:] = rng.uniform(-bound, bound, matrix.shape)
            if self.activation == "logistic":
                # At zero, the sigmoid has slope 0.25 and value 0.5. Without correcting for both,
                # the signal vanishes in a deep network and training starts on a long plateau.
                matrix *= 4 if layer_index else 2
                bias[:] = -0.5 * matrix.sum(axis=0) if layer_index else 0
        return network


@dataclass(frozen=True, eq=False)
class _MiniBatches:
    """Mini-batches stored as row indices into ``features``, with their standardised targets.

    Rows are copied lazily, one batch at a time. Materialising all batches would allocate megabytes
    for every fold, block and scan, and would not fit in the CPU cache.
    """

    features: np.ndarray
    drawn: list[tuple[np.ndarray, np.ndarray]]

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.features.take(indices, 0), targets) for indices, targets in self.drawn
        )


@dataclass(frozen=True, eq=False)
class _OptimizerState:
    """A network after ``steps`` Adam updates, with its second-moment accumulator in ``spread``."""

    network: Network
    spread: np.ndarray
    steps: int = 0

    def batches(
        self, seed: int, block: Block, steps: int, indices: np.ndarray | None = None
    ) -> _MiniBatches:
        """Sample ``steps`` shuffled batches from the block's rows at ``indices`` (default: all)."""
        indices = np.arange(len(block)) if indices is None else indices
        targets = self.network.z_scores(block.target).astype(np.float32)
        num_batches = ceil(len(indices) / _BATCH_ROWS)
        batch_size, remainder = divmod(len(indices), num_batches)
        offsets = [i * batch_size + min(i, remainder) for i in range(num_batches + 1)]
        spans = [slice(*span) for span in pairwise(offsets)][::-1]
        rng, batches = np.random.default_rng([seed, block.number, self.steps]), []
        while len(batches) < steps:
            order = rng.permutation(indices)
            shuffled_targets = targets.take(order)
            batches += [
                (order[span], shuffled_targets[span])
                for span in spans[: steps - len(batches)]
            ]
        return _MiniBatches(block.features, batches)

    def continued(
        self,
        learner: Perceptron,
        block: Block,
        steps: int,
        batches: _MiniBatches | None = None,
    ) -> np.ndarray:
        """Train on the given or new :meth:`batches` and return the weights and second moments."""
        batches = batches or self.batches(learner.seed, block, steps)
        return _train_network_group([learner], [self], batches)[0]


def _train_network_group(
    learners: Sequence[Perceptron],
    states: Sequence[_OptimizerState],
    batches: _MiniBatches,
) -> list[np.ndarray]:
    """Train networks that share a learning rate and step count.

    Their weights are concatenated, so each step gathers its batch and runs Adam only once. See
    :meth:`_OptimizerState.continued` for the result per network.
    """
    weights = _aligned_copy(np.concatenate([state.network.weights for state in states]))
    second_moment = _aligned_copy(np.concatenate([state.spread for state in states]))
    first_moment, gradient = (_aligned_copy(np.zeros_like(weights)) for _ in range(2))
    offsets = accumulate((len(state.spread) for state in states), initial=0)
    spans = [slice(*span) for span in pairwise(offsets)]
    backprop_factories = []
    for learner, state, span in zip(learners, states, spans):
        network, grads = (
            replace(state.network, weights=w[span]) for w in (weights, gradient)
        )
        backprop_factories.append(
            cache(partial(_Backpropagation, network, alpha=learner.alpha, out=grads))
        )

    learning_rate = learners[0].learning_rate
    completed_steps = states[0].steps
    # Convert the scalars to arrays once; NumPy would otherwise do so on every operation.
    beta1, beta2, epsilon = (np.array(n, weights.dtype) for n in (0.9, 0.999, 1e-7))
    for step, (features, targets) in enumerate(batches, 1):
        for get_backprop in backprop_factories:
            get_backprop(len(targets)).gradient(features, targets)
        # Both moments are stored as unnormalised decaying sums; ``bias_correction`` rescales them.
        first_moment *= beta1
        first_moment += gradient
        second_moment *= beta2
        second_moment += np.square(gradient, gradient)
        bias_correction = (10 * (1 - 0.999 ** (completed_steps + step))) ** 0.5 / (
            1 - 0.9**step
        )
        update = np.sqrt(second_moment, gradient)
        update += epsilon
        np.divide(first_moment, update, update)
        update *= learning_rate * bias_correction
        weights -= update
        if step % _STEPS_PER_CLEARING == 0:
            weights *= np.abs(weights) >= _LEAST_WEIGHT
            first_moment *= np.abs(first_moment) >= _LEAST_DRIFT
            second_moment *= second_moment >= _LEAST_SPREAD
    return [np.stack([weights[span], second_moment[span]]) for span in spans]


@dataclass(frozen=True, eq=False)
class _Outcome:
    """The pre-update validation error and the row-weighted updated state, summed over blocks."""

    error: float
    checked_rows: int
    state: np.ndarray | float
    trained_rows: int

    def __add__(self, other: "_Outcome") -> "_Outcome":
        return _Outcome(
            *(value + vars(other)[name] for name, value in vars(self).items())
        )


class _TrainingRun:
    """Tracks the training progress and best network of a single fit."""

    def __init__(self, data: TrainingSet, fit: Fit):
        self.learner = fit.learner
        target_stats = data.target_moments(fit)
        self.best = fit.learner.untrained(len(data.space.names), target_stats)
        self.descent = _OptimizerState(self.best, np.zeros_like(self.best.weights))
        block_rows = (
            target_stats.count
            * (1 - _VALIDATION_FRACTION)
            / data.block_counts[fit.segment]
        )
        self.steps_per_pass = ceil(block_rows / _BATCH_ROWS)
        self.lowest = inf
        self.improved_at = 0
        self.finished = False

    def next_steps(self) -> int:
        """Return the number of training steps for the next round.

        Returns 0 if the next validation may stop the run, since those steps could be wasted.
        """
        learner = self.learner
        completed_steps = self.descent.steps
        epochs_since_improvement = (
            completed_steps - self.improved_at
        ) / self.steps_per_pass
        if (
            completed_steps >= learner.warm_up_steps
            and epochs_since_improvement >= learner.patience
        ):
            return 0
        remaining_steps = learner.max_passes * self.steps_per_pass - completed_steps
        return min(completed_steps + _INITIAL_STEPS, _MAX_STEPS, remaining_steps)

    def advance(self, result: _Outcome) -> None:
        steps, state = self.next_steps(), self.descent
        val_loss = result.error / result.checked_rows
        if val_loss < self.lowest - self.learner.tolerance:
            self.improved_at = state.steps
        if val_loss < self.lowest:
            self.best, self.lowest = state.network, val_loss
        self.finished = not self.next_steps()
        if steps:
            weights, second_moment = result.state / result.trained_rows
            network = replace(state.network, weights=weights)
            self.descent = _OptimizerState(network, second_moment, state.steps + steps)


def _train_blocks(
    data: TrainingSet, requests: list[tuple[Fit, _OptimizerState, int]]
) -> dict[int, _Outcome]:
    """Validate each fit's network on each of its blocks and train it for the requested steps."""
    broadcast_requests = data.spark.sparkContext.broadcast(requests)
    segments = {fit.segment for fit, *_ in requests}
    results = data.map_blocks(
        segments,
        lambda segment, block: _train_block(broadcast_requests.value, segment, block),
    )
    broadcast_requests.destroy()
    return results


def _train_block(
    requests: list[tuple[Fit, _OptimizerState, int]], segment: int, block: Block
) -> Iterator[tuple[int, _Outcome]]:
    """Run a segment's training requests on one block, sharing identical batches between fits."""
    requests_by_fold = defaultdict(lambda: defaultdict(list))
    for i, (fit, state, steps) in enumerate(requests):
        if fit.segment == segment:
            requests_by_fold[fit.held_out][fit.learner.seed, state.steps, steps].append(
                i
            )
    for fold, batch_groups in requests_by_fold.items():
        val_indices, train_indices = _split_validation_train(block.outside(fold))
        if not len(train_indices):
            continue
        val_block = block[val_indices]
        for request_indices in batch_groups.values():
            fit, state, steps = requests[request_indices[0]]
            batches = state.batches(fit.learner.seed, block, steps, train_indices)
            for group in _group_training_requests(requests, request_indices):
                fits, states, _ = zip(*(requests[i] for i in group))
                learners = [fit.learner for fit in fits]
                zero_states = [0.0] * len(group)
                new_states = (
                    _train_network_group(learners, states, batches)
                    if steps
                    else zero_states
                )
                for i, state, new_state in zip(group, states, new_states):
                    error = _squared_error(state.network, val_block)
                    yield i, _Outcome(
                        error,
                        len(val_block),
                        new_state * len(train_indices),
                        len(train_indices),
                    )


def _group_training_requests(
    requests: list[tuple[Fit, _OptimizerState, int]], request_indices: list[int]
) -> Iterator[Sequence[int]]:
    """Split requests that share batches into size-limited groups with the same learning rate."""
    by_learning_rate = defaultdict(list)
    for i in request_indices:
        by_learning_rate[requests[i][0].learner.learning_rate].append(i)
    for indices in by_learning_rate.values():
        capacity = _MAX_WEIGHTS_PER_GROUP // max(
            len(requests[i][1].spread) for i in indices
        )
        yield from batched(indices, max(1, min(capacity, _MAX_NETWORKS_PER_GROUP)))


def _split_validation_train(rows: Sequence) -> tuple[Sequence, Sequence]:
    """Split rows into validation and training sets. If there are too few, use them for both."""
    val_size = int(len(rows) * _VALIDATION_FRACTION)
    return (rows[:val_size], rows[val_size:]) if val_size else (rows, rows)


def _squared_error(network: Network, block: Block) -> float:
    errors = network.signals(block.features)[-1][:, 0] - network.z_scores(block.target)
    return float(errors @ errors)


@lru_cache(maxsize=16)
def _constant_array(shape: tuple[int, ...], value: int, kind: np.dtype) -> np.ndarray:
    """Return a cached constant array. ``np.maximum`` is much faster with an array than a scalar."""
    return _aligned_copy(np.full(shape, value, kind))


def _aligned_copy(array: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that SIMD instructions never span two cache lines."""
    buffer = np.empty(array.nbytes + _CACHE_LINE_BYTES, np.uint8)
    copy = np.ndarray(
        array.shape, array.dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    copy[...] = array
    return copy
