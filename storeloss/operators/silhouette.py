"""Exact and estimated Euclidean silhouette scores for one or more groupings of the same points.

MLlib offers only the squared-distance silhouette, which has a closed form. The Euclidean version
needs all pairwise distances. Points are therefore hashed into blocks, and a task reduces a pair of
blocks (a tile) to one sum per point and group, for both blocks. Point pairs are never materialized
as rows, and large groups cause no skew. The exact computation is quadratic in the number of points.
The estimates compare a bounded random sample against all points, at linear cost.
"""

from collections.abc import Iterator, Sequence
from math import ceil, isqrt, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.defaults import SEED
from storeloss.functions.literals import array_literal, index_in
from storeloss.functions.numbers import seeded_uniform
from storeloss.operators.batches import to_matrix, to_vectors
from storeloss.operators.summaries import aggregate_with_overall
from storeloss.session import ship_package, get_shuffle_partitions, task_slots
from storeloss.sources.local import MAX_SEGMENTS, collect_bounded

ERROR_TOLERANCE = 0.02

_FAILURE_PROBABILITY = 0.01
_POINTS_PER_BLOCK = 8_192
_DISTANCE_BATCH_SIZE = 1 << 16
# Small enough for Spark to use code generation for the aggregation.
_SUMS_PER_ROW = 20
# Squared distances below this fraction of a point's squared norm are recomputed from differences.
_CLOSE_PAIR_THRESHOLD = 1e-4


def required_sample_size(tolerance: float) -> int:
    """Return the sample size for a mean silhouette within ``tolerance`` at 99% confidence.

    Uses Hoeffding's bound for values in [-1, 1], so it holds for any distribution.
    """
    if tolerance <= 0:
        raise ValueError("The allowed error must be above 0.")
    return ceil(2 * log(2 / _FAILURE_PROBABILITY) / tolerance**2)


DEFAULT_SAMPLE_SIZE = required_sample_size(ERROR_TOLERANCE)


class _Group(NamedTuple):
    grouping: int
    label: str
    size: int


class Silhouette:
    """Silhouette scores for the ``point`` arrays of a materialized table, for each grouping.

    Rows with a null in any grouping column are ignored.
    """

    def __init__(self, points: DataFrame, key: str, groupings: Sequence[str]):
        self.key = key
        self.groupings = list(groupings)
        labels = [F.col(name).cast("string") for name in groupings]
        points = points.dropna(subset=self.groupings)
        sizes = (
            points.select(F.posexplode(F.array(*labels))).groupBy("pos", "col").count()
        )
        # A group's ID is its index in this list.
        self._groups = sorted(
            _Group(*row) for row in collect_bounded(sizes, MAX_SEGMENTS, "groups")
        )
        self.size = sum(group.size for group in self._groups if group.grouping == 0)

        group_keys = [f"{group.grouping} {group.label}" for group in self._groups]
        group_ids = (
            index_in(group_keys, F.concat(F.lit(f"{n} "), label))
            for n, label in enumerate(labels)
        )
        self._members = points.select(key, "point", F.array(*group_ids).alias("groups"))

    def exact(self) -> DataFrame:
        """Return the ``label``, mean distances and ``silhouette`` for each point and ``grouping``.

        ``own_distance`` is null for a singleton group, and ``other_distance`` is null if there is
        no other group. In both cases the silhouette is 0.
        """
        return self._measure(F.lit(True), self.size)

    def estimate_means(
        self, seed: int = SEED, probes: int = DEFAULT_SAMPLE_SIZE
    ) -> dict[str, float]:
        """Estimate the mean silhouette of each grouping; exact for up to ``probes`` points."""
        is_sampled = seeded_uniform(seed, self.key) * self.size < probes
        scores = self._measure(is_sampled, min(probes, self.size))
        return dict(scores.groupBy("grouping").agg(F.avg("silhouette")).collect())

    def estimate_by_group(
        self, seed: int = SEED, probes: int = DEFAULT_SAMPLE_SIZE
    ) -> DataFrame:
        """Estimate the mean silhouette per group of the first grouping, and overall.

        Sampling is stratified by group, so small groups are covered as well as large ones.
        """
        grouping_col = self.groupings[0]
        group_size = self._group(F.col("groups")[0])["size"]
        is_sampled = seeded_uniform(seed, self.key) * group_size < probes
        sample_size = sum(
            min(probes, group.size) for group in self._groups if group.grouping == 0
        )
        means = (
            self._measure(is_sampled, sample_size)
            .filter(F.col("grouping") == grouping_col)
            .groupBy(F.col("label").alias(grouping_col), "group_size")
            .agg(F.avg("silhouette").alias("silhouette"))
        )
        aggregates = [
            F.expr("coalesce(sum(group_size), 0) AS stores"),
            F.expr("sum(group_size * silhouette) / sum(group_size) AS silhouette"),
        ]
        return aggregate_with_overall(means, grouping_col, "segment", aggregates)

    def _measure(self, is_sampled: Column, sample_size: int) -> DataFrame:
        target_group = self._group(F.col("pos"))
        totals = self._totals(self._distance_sums(is_sampled, sample_size)).withColumns(
            {
                "own": F.get("groups", target_group["grouping"]),
                "size": target_group["size"],
            }
        )
        distances = totals.groupBy(self.key, "own").agg(
            F.expr(
                "max(if(pos = own, try_divide(total, size - 1), NULL)) AS own_distance"
            ),
            F.expr("min(if(pos = own, NULL, total / size)) AS other_distance"),
        )
        own_group = self._group(F.col("own"))
        ratio = "try_divide(other_distance - own_distance, greatest(other_distance, own_distance))"
        return distances.select(
            self.key,
            F.get(F.lit(self.groupings), own_group["grouping"]).alias("grouping"),
            own_group["label"].alias("label"),
            own_group["size"].alias("group_size"),
            "own_distance",
            "other_distance",
            F.expr(f"coalesce({ratio}, 0) AS silhouette"),
        )

    def _totals(self, partial_sums: DataFrame) -> DataFrame:
        """Combine the per-tile sums into a ``total`` per point and group ID (``pos``).

        Sums are aggregated in wide format and exploded into rows only after the tiles are merged.
        """
        num_groups = max(len(self._groups), 1)
        chunk_size = ceil(num_groups / ceil(num_groups / _SUMS_PER_ROW))
        sum_exprs = (
            F.expr(f"sum(get(sums, first + {offset}))") for offset in range(chunk_size)
        )
        return (
            partial_sums.repartition(self.key)
            .withColumn(
                "first",
                F.explode(array_literal(range(0, num_groups, chunk_size), "int")),
            )
            .groupBy(self.key, "groups", "first")
            .agg(F.array(*sum_exprs).alias("totals"))
            .select(
                self.key,
                "groups",
                "first",
                F.posexplode("totals").alias("place", "total"),
            )
            .withColumn("pos", F.col("first") + F.col("place"))
            .filter(F.col("pos") < num_groups)
        )

    def _distance_sums(self, is_sampled: Column, sample_size: int) -> DataFrame:
        """Sum the distances from each sampled point to each group's points, per tile.

        Sampled points occupy the leading blocks. A tile pairs one of those with itself or with a
        later block, so each pair of blocks is processed only once.
        """
        spark = self._members.sparkSession
        key = self.key
        num_groups = len(self._groups)
        ship_package(spark)
        sample_blocks = max(
            ceil(sample_size / _POINTS_PER_BLOCK), isqrt(2 * task_slots(spark))
        )
        other_blocks = max(ceil((self.size - sample_size) / _POINTS_PER_BLOCK), 1)
        num_tasks = min(
            sample_blocks * (sample_blocks + other_blocks),
            max(get_shuffle_partitions(spark), task_slots(spark)),
        )

        key_hash = F.xxhash64(key)
        block_id = F.when(is_sampled, F.pmod(key_hash, sample_blocks)).otherwise(
            sample_blocks + F.pmod(key_hash, other_blocks)
        )
        num_partners = F.when(is_sampled, sample_blocks + other_blocks).otherwise(
            sample_blocks
        )
        tiles = (
            self._members.withColumn("block", block_id)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
            .selectExpr(
                "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
            )
            .withColumn(
                "task", F.expr(f"int((high * (high + 1) DIV 2 + low) % {num_tasks})")
            )
        )

        def sum_tile_distances(tile_key: tuple, points: pa.Table) -> pa.Table:
            block_ids, (low, high) = points["block"].to_numpy(), (
                n.as_py() for n in tile_key[1:]
            )
            side_indices = np.flatnonzero(block_ids == low), np.flatnonzero(
                block_ids == high
            )
            inputs = to_matrix(points["point"]), to_matrix(points["groups"]), num_groups
            sums = _sum_distances_by_group(
                *inputs, *side_indices, both_sides=low < high < sample_blocks
            )
            result = points.select([key, "groups"]).append_column(
                "sums", to_vectors(sums)
            )
            return result.filter(block_ids < sample_blocks)

        schema = (
            f"{key} {dict(tiles.dtypes)[key]}, groups array<int>, sums array<double>"
        )
        partitioned = tiles.repartitionById(num_tasks, "task")
        return partitioned.groupBy("task", "low", "high").applyInArrow(
            sum_tile_distances, schema
        )

    def _group(self, group_id: Column) -> Column:
        groups = [group._asdict() for group in self._groups]
        return F.get(
            array_literal(groups, "struct<grouping: int, label: string, size: long>"),
            group_id,
        )


def _sum_distances_by_group(
    points: np.ndarray,
    groups: np.ndarray,
    num_groups: int,
    left: np.ndarray,
    right: np.ndarray,
    both_sides: bool,
) -> np.ndarray:
    """Sum each left point's distances to the right points by group, and vice versa if requested.

    Right points with identical group memberships are summed first, so extra groupings are cheap.
    """
    sums, membership = np.zeros((2, len(points), num_groups))
    if not (len(left) and len(right)):
        return sums
    np.put_along_axis(membership, groups, 1.0, axis=1)
    right = right[np.lexsort(groups[right].T)]
    run_starts = np.flatnonzero(np.diff(groups[right], axis=0, prepend=-1).any(axis=1))
    run_membership = membership[right[run_starts]]
    right_sums = np.zeros((num_groups, len(right)))
    for rows, distances in _iter_distance_batches(points, left, right):
        sums[rows] = np.add.reduceat(distances, run_starts, axis=1) @ run_membership
        if both_sides:
            batch_groups = np.unique(groups[rows])
            right_sums[batch_groups] += (
                membership[np.ix_(rows, batch_groups)].T @ distances
            )
    if both_sides:
        sums[right] = right_sums.T
    return sums


def _iter_distance_batches(
    points: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left point indices with their distances to all right points.

    Squared distances are computed with one matrix product. That loses precision for close pairs,
    so those are recomputed from their differences, and identical points get a distance of exactly 0.
    """
    centred = points - points.mean(axis=0, dtype=np.float64)
    sq_norms = np.square(centred).sum(axis=1, keepdims=True)
    ones = np.ones((len(points), 1))
    left_terms = np.hstack([-2 * centred, sq_norms, ones])
    right_terms = np.ascontiguousarray(np.hstack([centred, ones, sq_norms])[right].T)
    for rows in np.array_split(
        left, 1 + len(left) * len(right) // _DISTANCE_BATCH_SIZE
    ):
        sq_dists = left_terms[rows] @ right_terms
        left_idx, right_idx = np.divmod(
            np.flatnonzero(sq_dists <= _CLOSE_PAIR_THRESHOLD * sq_norms[rows]),
            len(right),
        )
        diffs = points.take(rows[left_idx], axis=0) - points.take(
            right[right_idx], axis=0
        )
        sq_dists[left_idx, right_idx] = np.einsum("ij,ij->i", diffs, diffs)
        yield rows, np.sqrt(sq_dists, out=sq_dists)
