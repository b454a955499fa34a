"""Regression trees stored as flat arrays for portable scoring, pruning and serialization."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

LEAF = -1


@dataclass(frozen=True, eq=False)
class Trees:
    """A weighted sum of trees, with one array entry per node.

    Nodes are stored in breadth-first order, roots first. The children of the n-th internal node are
    the n-th pair after the roots, and a row goes left if its feature is at most the threshold.
    ``gain`` is the reduction in squared error from a split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    tree_weights: np.ndarray
    offset: float = 0.0

    def __len__(self) -> int:
        return len(self.tree_weights)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.offset + self.tree_weights @ self.value[self.leaves(features)]

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in each tree, as a matrix of shape (trees, rows)."""
        num_rows, num_features = features.shape
        values = features.ravel()
        node_ids = np.repeat(np.arange(len(self)), num_rows)
        active = np.flatnonzero(self.feature[node_ids] != LEAF)
        while len(active):
            node = node_ids[active]
            goes_right = (
                values[active % num_rows * num_features + self.feature[node]]
                > self.threshold[node]
            )
            node_ids[active] = node = self._first_child[node] + goes_right
            active = active[self.feature[node] != LEAF]
        return node_ids.reshape(len(self), num_rows)

    def splits_within(self, max_depth: int, max_leaves: int) -> np.ndarray:
        """Return a mask of splits chosen best-first by gain within the limits (0 is unlimited)."""
        is_eligible = (self.feature != LEAF) & (self._depth < (max_depth or np.inf))
        if not max_leaves:
            return is_eligible
        # Pad unused leaf slots with a sentinel node that never splits.
        gains = np.append(np.where(is_eligible, self.gain, -np.inf), -np.inf)
        leaves = np.full((len(self), max_leaves), len(is_eligible))
        leaves[:, 0] = trees = np.arange(len(self))
        split_mask = np.zeros_like(is_eligible)
        for num_leaves in range(1, max_leaves):
            best_slot = gains[leaves[trees, :num_leaves]].argmax(axis=1)
            can_split = gains[leaves[trees, best_slot]] > -np.inf
            trees = trees[can_split]
            best_slot = best_slot[can_split]
            split_mask[leaves[trees, best_slot]] = True
            leaves[trees, best_slot] = self._first_child[leaves[trees, best_slot]]
            leaves[trees, num_leaves] = leaves[trees, best_slot] + 1
        return split_mask

    def values_under(self, split_mask: np.ndarray) -> np.ndarray:
        """Return the prediction at each node as if the trees were pruned to ``split_mask``."""
        values = self.value.copy()
        for nodes, parents in self._levels:
            values[nodes] = np.where(
                split_mask[parents], values[nodes], values[parents]
            )
        return values

    def cut_back(self, split_mask: np.ndarray) -> Self:
        """Return the ensemble pruned to the splits in ``split_mask``."""
        keep_mask = np.ones(len(split_mask), bool)
        keep_mask[len(self) :] = split_mask[self.feature != LEAF].repeat(2)
        arrays = (
            np.where(split_mask, self.feature, LEAF),
            self.threshold,
            self.value,
            self.gain,
        )
        return Trees(
            *(array[keep_mask] for array in arrays), self.tree_weights, self.offset
        )

    def importances(self, num_features: int) -> np.ndarray:
        """Return each feature's share of a tree's total gain, averaged over trees with splits."""
        tree_ids = np.arange(len(self.feature))
        for nodes, parents in self._levels:
            tree_ids[nodes] = tree_ids[parents]
        split_mask = self.feature != LEAF
        gains = np.zeros((len(self), num_features))
        np.add.at(
            gains,
            (tree_ids[split_mask], self.feature[split_mask]),
            self.gain[split_mask],
        )
        gains = gains[gains.sum(axis=1) > 0]
        return (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )

    @cached_property
    def _first_child(self) -> np.ndarray:
        return len(self) + 2 * np.cumsum(self.feature != LEAF) - 2

    @cached_property
    def _levels(self) -> list[tuple[slice, np.ndarray]]:
        """The node slice and parent indices for each level below the roots."""
        levels, level = [], slice(0, len(self))
        while len(
            parents := np.flatnonzero(self.feature[level] != LEAF).repeat(2)
            + level.start
        ):
            level = slice(level.stop, level.stop + len(parents))
            levels.append((level, parents))
        return levels

    @cached_property
    def _depth(self) -> np.ndarray:
        sizes = [len(self), *(len(parents) for _, parents in self._levels)]
        return np.repeat(np.arange(len(sizes), dtype=np.int16), sizes)
