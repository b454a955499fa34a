"""Training data shared across concurrent fits, and the learner interface that consumes it.

Each learner has a single training implementation, which runs as Spark jobs over all of a segment's
rows regardless of segment size. The block size only controls how rows are distributed across tasks.
"""

import pickle
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import accumulate
from math import ceil, prod
from operator import add
from threading import Condition, Lock
from typing import ClassVar, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.defaults import SEED
from storeloss.functions.literals import array_literal, index_in
from storeloss.functions.numbers import seeded_hash
from storeloss.models.features import FeatureSpace
from storeloss.models.metrics import Loss
from storeloss.operators.batches import (
    Summaries,
    sum_by_key,
    aggregate_batches,
    to_matrix,
)
from storeloss.operators.moments import Moments
from storeloss.session import ship_package, get_shuffle_partitions, task_slots
from storeloss.sources.local import MAX_SEGMENTS, collect_bounded

# A task holds one block in memory at a time: about 3 MB with 40 features.
BLOCK_ROWS_CONF = "spark.storeloss.blockRows"
_BLOCK_ROWS = 16_384
# Amortize Python task startup, which costs as much as training on a block or two on every scan.
_BLOCKS_PER_TASK = 64

_MAX_FOLDS = 100

# MLlib caches a copy of the rows for each fit, at a few hundred bytes per row.
_REPLICATED_ROWS_PER_SLOT = 1_000_000

# Target moments, keyed by segment label and fold.
SegmentStats = dict[Hashable, dict[int, Moments]]


class Model(Protocol):
    """A fitted regressor, implemented as a dataclass of arrays and scalars."""

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row of the feature matrix."""


@dataclass(frozen=True, eq=False)
class Block:
    """A batch of rows from one segment. ``number`` identifies a serialized block in its segment."""

    features: np.ndarray
    target: np.ndarray
    fold: np.ndarray
    number: int = 0

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dtype: type = np.float64) -> Self:
        features = to_matrix(rows["features"]).astype(dtype, copy=False)
        return cls(features, rows["target"].to_numpy(), rows["fold"].to_numpy())

    def __len__(self) -> int:
        return len(self.target)

    def __getitem__(self, rows) -> Self:
        return Block(
            self.features[rows], self.target[rows], self.fold[rows], self.number
        )

    def without(self, fold: int | None) -> Self:
        """Return the rows that are not in ``fold``."""
        return self if fold is None else self[self.fold != fold]

    def outside(self, fold: int | None) -> np.ndarray:
        """Return the indices of the rows that are not in ``fold``."""
        return (
            np.arange(len(self)) if fold is None else np.flatnonzero(self.fold != fold)
        )

    def to_bytes(self) -> bytes:
        """Serialize the block for caching across scans, bit-packing trailing indicator columns."""
        is_non_binary = ((self.features != 0) & (self.features != 1)).any(axis=0)
        numeric, indicators = np.hsplit(
            self.features, [len(np.trim_zeros(is_non_binary, "b"))]
        )
        bits = np.packbits(indicators > 0)
        return pickle.dumps(
            (numeric, bits, indicators.shape, self.target, self.fold, self.number)
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> Self:
        """Deserialize a block written by :meth:`to_bytes`."""
        numeric, bits, shape, *rest = pickle.loads(payload)
        indicators = np.unpackbits(bits, count=prod(shape)).reshape(shape)
        return cls(np.hstack([numeric, indicators], dtype=numeric.dtype), *rest)


@dataclass(frozen=True)
class Fit:
    """One model to train: a learner, a segment index and an optional held-out fold."""

    learner: "Learner"
    segment: int
    held_out: int | None = None

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter to the training rows for this fit."""
        segment_df = rows.filter(f"segment = {self.segment}")
        return (
            segment_df
            if self.held_out is None
            else segment_df.filter(f"fold != {self.held_out}")
        )


class Learner(ABC):
    """A regression algorithm and its hyperparameters, implemented as a frozen dataclass."""

    # Maximum number of fits that one ``fit_all`` call may hold in memory.
    fits_at_once: ClassVar[int] = 6

    @classmethod
    @abstractmethod
    def fit_all(cls, data: "TrainingSet", fits: Sequence[Fit]) -> dict[Fit, Model]:
        """Train one model per fit using Spark jobs, for segments of any size."""

    @classmethod
    def held_out_losses(
        cls, data: "TrainingSet", fits: Sequence[Fit], variants: Mapping, loss: Loss
    ) -> dict[Fit, np.ndarray]:
        """Train, then sum the loss of each fit's ``variants`` on its held-out fold in one scan."""
        models_by_fold = defaultdict(dict)
        for fit, model in cls.fit_all(data, fits).items():
            models_by_fold[fit.segment, fit.held_out][fit] = model
        bc_models = data.spark.sparkContext.broadcast(dict(models_by_fold))

        def compute_losses(segment: int, fold: int, rows: Block):
            for fit, model in bc_models.value.get((segment, fold), {}).items():
                predictions = fit.learner.predict_variants(
                    model, variants[fit.learner], rows.features
                )
                yield fit, np.array(
                    [loss(predicted, rows.target).sum() for predicted in predictions]
                )

        losses = data.scan(compute_losses)
        bc_models.destroy()
        return losses

    @classmethod
    def share_fits(cls, learners: Sequence[Self]) -> dict[Self, list[Self]]:
        """Group learners that can share a fitted model, keyed by the learner to train."""
        return {learner: [learner] for learner in learners}

    def predict_variants(
        self, model: Model, variants: Sequence[Self], features: np.ndarray
    ) -> list[np.ndarray]:
        """Return predictions for each variant grouped under this learner by :meth:`share_fits`."""
        return [model.predict(features)]


class TrainingSet:
    """Context manager for encoded rows, organized by segment and an optional ``fold`` column.

    ``rows`` should be a materialized table that is unique on ``keys``, and ``segment_stats`` is its
    :func:`compute_segment_stats` result. Rows with a null segment are excluded. If no ``segment``
    column is given, all rows form a single segment.
    """

    def __init__(
        self,
        rows: DataFrame,
        space: FeatureSpace,
        target: str,
        segment: str | None,
        keys: Sequence[str],
        segment_stats: SegmentStats,
    ):
        self.spark = rows.sparkSession
        self.space = space
        self.segment = segment
        self.labels = list(segment_stats)
        self.targets = list(segment_stats.values())
        self.sizes = [
            sum(moments.count for moments in folds.values()) for folds in self.targets
        ]
        self.block_rows = int(self.spark.conf.get(BLOCK_ROWS_CONF, str(_BLOCK_ROWS)))
        self.block_counts = [
            max(2, ceil(size / self.block_rows)) for size in self.sizes
        ]

        label, fold = _label_and_fold(rows, segment)
        index_cols = {"segment": index_in(self.labels, label), "fold": fold}
        self._numbered = rows.filter(label.isNotNull()).withColumns(index_cols)
        self._target = target
        self._draw = seeded_hash(SEED, F.lit("block"), *keys)
        self.rows = self._encoded(self._numbered)
        self._cached: dict[str, DataFrame | RDD] = {}
        self._caching = Lock()
        self._copied_rows, self._copying = 0, Condition()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for dataset in self._cached.values():
            dataset.unpersist()

    def cached[Rows: (DataFrame, RDD)](
        self, name: str, build: Callable[[], Rows]
    ) -> Rows:
        """Build and persist a dataset shared across fits. Lineage recovers any lost partitions."""
        with self._caching:
            if name not in self._cached:
                self._cached[name] = build().persist(StorageLevel.MEMORY_AND_DISK)
        return self._cached[name]

    @contextmanager
    def room_for(self, fit: Fit) -> Iterator[None]:
        """Block until the cluster has capacity to copy the fit's rows, or holds no other copy."""
        num_rows = self.target_moments(fit).count
        limit = _REPLICATED_ROWS_PER_SLOT * task_slots(self.spark)
        with self._copying:
            self._copying.wait_for(
                lambda: self._copied_rows <= max(limit - num_rows, 0)
            )
            self._copied_rows += num_rows
        try:
            yield
        finally:
            with self._copying:
                self._copied_rows -= num_rows
                self._copying.notify_all()

    def in_draw_order(self, segment: int, partitions: int) -> DataFrame:
        """Repartition and sort a segment's rows by ``draw`` before one-hot encoding widens them."""
        segment_df = self._numbered.filter(f"segment = {segment}").repartition(
            partitions, self._draw
        )
        return self._encoded(segment_df.sortWithinPartitions(self._draw))

    def _encoded(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        return rows.select(
            *passthrough_cols,
            "segment",
            "fold",
            self._draw.alias("draw"),
            self.space.vector().alias("features"),
            F.col(self._target).cast("double").alias("target"),
        )

    def target_moments(self, fit: Fit) -> Moments:
        """Return the count, mean and scatter of the target over the fit's training rows."""
        return reduce(
            add, (m for f, m in self.targets[fit.segment].items() if f != fit.held_out)
        )

    def moments(self, fit: Fit) -> Moments:
        """Return moments of the features and target (last column) over the fit's training rows.

        A single aggregation is shared by all segments and folds.
        """
        folds = (fold for fold in self.targets[fit.segment] if fold != fit.held_out)
        return reduce(add, (self._fold_moments[fit.segment, fold] for fold in folds))

    @cached_property
    def _fold_moments(self) -> dict[tuple[int, int], Moments]:
        return self.space.moments(self._numbered, self._target, ["segment", "fold"])

    def scan(self, func: Callable[[int, int, Block], Summaries]) -> dict:
        """Apply ``func(segment, fold, rows)`` without shuffling rows, and sum results by key."""
        num_folds = 1 + max(map(max, self.targets))

        def apply_per_group(batch):
            block = Block.of(batch)
            group_ids = batch["segment"].to_numpy() * num_folds + block.fold
            for group_id in np.unique(group_ids).tolist():
                yield from func(
                    *divmod(group_id, num_folds), block[group_ids == group_id]
                )

        return aggregate_batches(self.rows.drop("draw"), apply_per_group)

    def map_blocks(
        self, segments: set[int], func: Callable[[int, Block], Summaries]
    ) -> dict:
        """Apply ``func(segment, block)`` to every block of ``segments``, and sum results by key.

        Block membership and the random row order are independent of the input partitioning.
        """

        def process_block(record: tuple[int, int, bytes]) -> Summaries:
            segment, _, payload = record
            return (
                func(segment, Block.from_bytes(payload)) if segment in segments else ()
            )

        # Cache as a Python RDD; a cached DataFrame would be converted again on every scan.
        blocks_rdd = self.cached("blocks", lambda: self._packed_blocks().rdd.map(tuple))
        return sum_by_key(blocks_rdd.flatMap(process_block))

    def _packed_blocks(self) -> DataFrame:
        ship_package(self.spark)
        block_id = F.pmod(self._draw, _lookup_by_segment(self.block_counts))
        partitioned_df = self._dealt(
            self._numbered.withColumn("block", block_id),
            get_shuffle_partitions(self.spark),
        )
        # Encode after the shuffle, since one-hot encoding makes the rows several times wider.
        grouped = self._encoded(partitioned_df, "task", "block").groupBy(
            "task", "segment", "block"
        )
        blocks_df = grouped.applyInArrow(
            _serialize_block, "segment int, block long, rows binary"
        )
        slots = task_slots(self.spark)
        waves = ceil(sum(self.block_counts) / (slots * _BLOCKS_PER_TASK))
        return self._dealt(blocks_df, slots * waves).drop("task")

    def _dealt(self, df: DataFrame, num_tasks: int) -> DataFrame:
        """Assign blocks round-robin to at most ``num_tasks`` partitions.

        Hash partitioning would be skewed when there are few blocks.
        """
        num_tasks = min(sum(self.block_counts), num_tasks)
        task_id = (
            _lookup_by_segment([0, *accumulate(self.block_counts)]) + F.col("block")
        ) % num_tasks
        return df.withColumn("task", task_id.cast("int")).repartitionById(
            num_tasks, "task"
        )


def sum_losses(
    scored_df: DataFrame, fits: Sequence[Fit], loss: Loss
) -> dict[Fit, np.ndarray]:
    """Sum losses per fit over rows with a ``fit`` index, ``target`` and ``predicted`` array."""

    def sum_by_fit(batch):
        indices = batch["fit"].to_numpy()
        target = batch["target"].to_numpy()
        losses = np.array(
            [loss(column, target) for column in to_matrix(batch["predicted"]).T]
        )
        return (
            (i, losses[:, indices == i].sum(axis=1))
            for i in np.unique(indices).tolist()
        )

    totals = aggregate_batches(
        scored_df.select("fit", "target", "predicted"), sum_by_fit
    )
    return {fits[index]: total for index, total in totals.items()}


def compute_segment_stats(
    rows: DataFrame, target: str, segment: str | None
) -> SegmentStats:
    """Compute the row count and target moments per segment and fold."""
    label, fold = _label_and_fold(rows, segment)
    grouped = rows.filter(label.isNotNull()).groupBy(
        label.alias("label"), fold.alias("fold")
    )
    grouped = grouped.agg(F.count("*"), F.avg(target), F.var_pop(target))
    stats = defaultdict(dict)
    for name, fold_id, count, mean, variance in sorted(
        collect_bounded(grouped, MAX_SEGMENTS * _MAX_FOLDS, "segments and folds")
    ):
        stats[name][fold_id] = Moments(
            count, np.array([mean]), np.array([[variance * count]])
        )
    return dict(stats)


def _label_and_fold(rows: DataFrame, segment: str | None) -> tuple[Column, Column]:
    label = F.col(segment) if segment else F.lit(0)
    return label, F.col("fold") if "fold" in rows.columns else F.lit(0)


def _lookup_by_segment(values: Sequence[int]) -> Column:
    return F.get(array_literal(values, "long"), "segment")


def _serialize_block(rows: pa.Table) -> pa.Table:
    block = Block.of(rows, np.float32)[np.argsort(rows["draw"].to_numpy())]
    key = rows.select(["segment", "block"]).slice(0, 1)
    block = replace(block, number=key["block"][0].as_py())
    return key.append_column("rows", [[block.to_bytes()]])
