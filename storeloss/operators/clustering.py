"""K-means on all points, with seeded restarts and a fixed numbering of the clusters.

MLlib seeds every run and makes its first passes. Many points can need hundreds more, each of which
would be a job per run, so the runs that are still moving go on together, in one scan per pass.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil
from operator import itemgetter

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.defaults import SEED
from storeloss.functions.literals import array_literal
from storeloss.operators.batches import (
    Summaries,
    sum_by_key,
    to_record_batches,
    to_matrix,
)
from storeloss.session import run_concurrently, task_slots

_POINTS_PER_PARTITION = 25_000
_POINTS_PER_TASK = 5_000
_CONVERGENCE_TOLERANCE = 1e-9
# Rounds of k-means|| seeding. More are tried only if fewer leave a cluster without points.
_INIT_ROUNDS = (2, 8, 32)
# The passes that MLlib makes, a job each, divided among the runs. No result depends on it.
_SEPARATE_PASSES = 120


@dataclass(eq=False)
class _KMeansRun:
    """The centres that one seeding has reached, and what the last pass found."""

    centres: np.ndarray
    squared_error: float
    all_occupied: bool
    settled: bool

    def advance(self, totals: np.ndarray) -> None:
        """Move each centre to the mean of its points; one without points stays."""
        sums, sizes = totals[:, :-2], totals[:, -2:-1]
        means = np.divide(sums, sizes, out=self.centres.copy(), where=sizes > 0)
        self.settled = (
            np.linalg.norm(means - self.centres, axis=1).max() <= _CONVERGENCE_TOLERANCE
        )
        self.centres, self.squared_error = means, totals[:, -1].sum()
        self.all_occupied = sizes.all()


class KMeans:
    """Clusters the ``point`` arrays of a stored table whose rows are identified by ``key``."""

    def __init__(
        self,
        points: DataFrame,
        key: str,
        seed: int = SEED,
        restarts: int = 5,
        max_passes: int = 10_000,
    ):
        self.points = points.select(key, "point")
        self.key = key
        self.seed = seed
        self.restarts = restarts
        self.max_passes = max_passes

    @property
    def distinct_points(self) -> int:
        """The number of different points, and so the most clusters there can be."""
        return self._counts[1]

    def fit(self, counts: Iterable[int], sort_axis: int = 0) -> dict[int, np.ndarray]:
        """The centres for each possible cluster count, in rising order along ``sort_axis``."""
        # Imported here, since Python workers load this module too and have no use for MLlib.
        from pyspark.ml.functions import array_to_vector

        counts = sorted(count for count in counts if 0 < count <= self.distinct_points)
        if not counts:
            return {}
        # MLlib's random draws follow the partitioning, so that is made to depend on the keys alone.
        vectors = (
            self.points.repartition(
                1 + ceil(self._counts[0] / _POINTS_PER_PARTITION), self.key
            )
            .sortWithinPartitions(self.key)
            .select(array_to_vector("point").alias("vector"))
            .persist()
        )
        seeds = range(self.seed, self.seed + self.restarts)
        starts = [(k, seed) for k in counts if k > 1 for seed in seeds]
        results = [self._mean()] if 1 in counts else []
        try:
            results += self._run_all(vectors, starts)
        finally:
            vectors.unpersist()
        best = (
            min((r for r in results if len(r[1]) == k), key=itemgetter(0))[1]
            for k in counts
        )
        return {len(c): c[np.lexsort((*c.T[::-1], c[:, sort_axis]))] for c in best}

    @cached_property
    def _counts(self) -> tuple[int, int]:
        return self.points.agg(F.count("*"), F.count_distinct("point")).first()

    def _run_all(
        self, vectors: DataFrame, starts: Sequence[tuple[int, int]]
    ) -> list[tuple[float, np.ndarray]]:
        """The squared error and the centres that Lloyd's passes reach for each count and seed."""
        runs, waiting = {}, starts
        passes = min(self.max_passes, max(2, _SEPARATE_PASSES // max(len(starts), 1)))
        for rounds in _INIT_ROUNDS:
            seedings = [
                partial(self._begin, vectors, *start, rounds, passes)
                for start in waiting
            ]
            runs |= zip(waiting, run_concurrently(vectors.sparkSession, seedings))
            if moving := [run for run in runs.values() if not run.settled]:
                self._settle(moving, passes)
            waiting = [
                (count, seed)
                for (count, seed), run in runs.items()
                if len(run.centres) < count or not run.all_occupied
            ]
            if not waiting:
                return [(run.squared_error, run.centres) for run in runs.values()]
        raise RuntimeError(
            f"The points lie too close together for {waiting[0][0]} clusters."
        )

    def _begin(
        self, vectors: DataFrame, count: int, seed: int, rounds: int, passes: int
    ) -> _KMeansRun:
        from pyspark.ml import clustering

        settings = {
            "k": count,
            "seed": seed,
            "maxIter": passes,
            "tol": _CONVERGENCE_TOLERANCE,
        }
        model = clustering.KMeans(initSteps=rounds, **settings).fit(
            vectors.toDF("features")
        )
        found = model.summary
        centres = np.array(model.clusterCenters())
        # The sizes cost a scan and a shuffle. A run that goes on gets them from its next pass.
        settled = found.numIter < passes
        return _KMeansRun(
            centres, found.trainingCost, settled and all(found.clusterSizes), settled
        )

    def _settle(self, runs: Sequence[_KMeansRun], passes_made: int) -> None:
        """Continue the runs over all the points until none of them moves."""
        slots = task_slots(self.points.sparkSession)
        tasks = min(ceil(self._counts[0] / _POINTS_PER_TASK), slots)
        batches = to_record_batches(
            self.points.repartition(tasks, self.key).select("point")
        )
        blocks = batches.map(lambda batch: to_matrix(batch["point"]).astype(np.float64))
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for _ in range(passes_made + 1, self.max_passes):
                assign = partial(_cluster_totals, [run.centres for run in runs])
                for number, totals in sum_by_key(blocks.flatMap(assign)).items():
                    runs[number].advance(totals)
                if not (runs := [run for run in runs if not run.settled]):
                    return
        finally:
            blocks.unpersist()
        count = len(runs[0].centres)
        raise RuntimeError(
            f"{count} clusters did not settle in {self.max_passes} passes."
        )

    def _mean(self) -> tuple[float, np.ndarray]:
        """The centre of a single cluster, which MLlib does not offer."""
        axes = (
            self.points.select(F.posexplode("point"))
            .groupBy("pos")
            .avg("col")
            .collect()
        )
        return 0.0, np.array([[mean for _, mean in sorted(axes)]])


def _cluster_totals(runs: Sequence[np.ndarray], points: np.ndarray) -> Summaries:
    """Per run and centre: the sum of the points nearest to it, their count and their error."""
    # Measured from the points' own mean, expanded squares lose no digits to a distant origin.
    origin = points.mean(axis=0)
    offsets = points - origin
    terms = np.column_stack(
        [offsets, np.ones(len(points)), np.square(offsets).sum(axis=1)]
    )
    for number, centres in enumerate(runs):
        own = centres - origin
        factors = np.column_stack(
            [-2 * own, np.square(own).sum(axis=1), np.ones(len(own))]
        )
        nearest = (terms @ factors.T).argmin(axis=1)
        totals = np.eye(len(own)).take(nearest, axis=0).T @ terms
        totals[:, -1] = (totals * factors).sum(axis=1)
        totals[:, :-2] += totals[:, -2:-1] * origin
        yield number, totals


def nearest_centre(point: Column, centres: np.ndarray) -> Column:
    """A struct with the ``squared_distance`` to the nearest centre and that centre's ``label``."""

    def measure(centre: Column, label: Column) -> Column:
        offsets = F.zip_with(point, centre, lambda own, other: own - other)
        squared = F.aggregate(
            offsets, F.lit(0.0), lambda total, offset: total + offset * offset
        )
        return F.struct(squared.alias("squared_distance"), label.alias("label"))

    return F.array_min(
        F.transform(array_literal(centres.tolist(), "array<double>"), measure)
    )
