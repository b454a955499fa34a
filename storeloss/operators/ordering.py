"""Exact row indexing and ordered splits without a window over an entire group.

``row_number`` or ``ntile`` over a segment or a very large store would sort it in a single task.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.functions.literals import array_literal, index_in
from storeloss.sources.local import MAX_SEGMENTS, collect_bounded
from storeloss.sources.storage import materialize

SplitSizes = Mapping[Hashable, Sequence[int]]

# Each search pass narrows a key range to one of 2**10 histogram buckets.
_BUCKET_BITS = 10

# monotonically_increasing_id puts the row number in the lower 33 bits and the partition ID above.
_PARTITION_ID_SHIFT = 33


def with_index(
    df: DataFrame, order_by: Sequence[str | Column], name: str = "index"
) -> DataFrame:
    """Add a zero-based row index following ``order_by``, which must not have ties.

    Range partitioning on the full sort key distributes even very large groups evenly. It samples
    its input first, so pass a materialized table. The partitions are materialized before their
    rows are counted, which keeps the index stable across task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _PARTITION_ID_SHIFT).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())

    offsets, rows_before = [], 0
    for partition in range(max(partition_sizes, default=0) + 1):
        offsets.append(rows_before - (partition << _PARTITION_ID_SHIFT))
        rows_before += partition_sizes.get(partition, 0)
    return indexed_df.withColumn(
        name, F.col(name) + F.get(array_literal(offsets, "long"), partition_id)
    )


class _KeyBucket(NamedTuple):
    """A histogram bucket: an inclusive key range within one group, and its row count."""

    group: Hashable
    lowest: int
    highest: int
    rows: int

    def key_at(self, rank: int) -> int | None:
        """Return the key at a zero-based rank, or None if the bucket bounds do not determine it."""
        if rank == 0 or self.highest - self.lowest + 1 == self.rows:
            return self.lowest + rank
        if self.lowest == self.highest:
            raise ValueError(
                f"Cannot cut between rows that share the key {self.lowest}."
            )
        return None


def split_groups(
    df: DataFrame,
    group: Column,
    key: Column,
    get_split_sizes: Callable[[Mapping[Hashable, int]], SplitSizes],
) -> tuple[Column, SplitSizes]:
    """Divide each group, ordered by a unique integer ``key``, into contiguous splits of exact size.

    ``get_split_sizes`` takes the row count per group and returns each group's split sizes. This
    function returns a column with each row's zero-based split index, along with those sizes. The
    index is null if the group is null or missing from the sizes.

    The input rows are not sorted or shuffled. Each split boundary is found by repeatedly refining
    the histogram bucket that contains it; a million rows take two scans of ``df`` and a trillion
    about five. The returned column only compares each row's key with those boundaries.
    """
    keys_df = df.select(group.alias("label"), key.cast("long").alias("key")).dropna()
    histogram = _build_histogram(keys_df.withColumn("shift", F.lit(64 - _BUCKET_BITS)))
    split_sizes = get_split_sizes(
        {label: sum(b.rows for b in buckets) for label, buckets in histogram.items()}
    )

    targets = [
        _find_bucket_by_rank(histogram[label], rank)
        for label, sizes in split_sizes.items()
        for rank in accumulate(sizes)
        if rank < sum(sizes)
    ]
    while unresolved := {
        bucket for bucket, rank in targets if bucket.key_at(rank) is None
    }:
        histogram = _build_histogram(_filter_to_buckets(keys_df, unresolved))
        for i, (bucket, rank) in enumerate(targets):
            if bucket in unresolved:
                sub_buckets = [
                    b
                    for b in histogram[bucket.group]
                    if bucket.lowest <= b.lowest <= bucket.highest
                ]
                targets[i] = _find_bucket_by_rank(sub_buckets, rank)

    boundaries = [
        [b.key_at(rank) for b, rank in targets if b.group == label]
        for label in split_sizes
    ]
    group_bounds = F.get(
        array_literal(boundaries, "array<long>"), index_in(list(split_sizes), group)
    )
    # Count greater boundaries by sorting: a lambda filter would be interpreted on every split scan.
    num_greater = (
        F.array_position(
            F.sort_array(F.array_append(group_bounds, key.cast("long")), False), key
        )
        - 1
    )
    num_bounds = F.array_size(group_bounds)
    return num_bounds - F.coalesce(num_greater.cast("int"), num_bounds), split_sizes


def _build_histogram(keys_df: DataFrame) -> dict[Hashable, list[_KeyBucket]]:
    """Return each group's non-empty buckets of width ``2**shift``, in key order."""
    counts = keys_df.groupBy("label", "shift", F.expr("shiftright(key, shift) AS cell"))
    counts = counts.agg(F.min("key"), F.max("key"), F.count("*")).drop("shift", "cell")
    histogram = defaultdict(list)
    for row in sorted(
        collect_bounded(counts, MAX_SEGMENTS << _BUCKET_BITS, "histogram cells")
    ):
        histogram[row.label].append(_KeyBucket(*row))
    return histogram


def _filter_to_buckets(keys_df: DataFrame, buckets: Iterable[_KeyBucket]) -> DataFrame:
    """Keep the keys within ``buckets`` and add the ``shift`` that subdivides each bucket."""
    shift = F.when(F.lit(False), 0)
    for bucket in buckets:
        in_range = F.expr(f"key BETWEEN {bucket.lowest} AND {bucket.highest}")
        bits = (bucket.highest - bucket.lowest).bit_length()
        shift = shift.when(
            in_range & (F.col("label") == bucket.group), max(bits - _BUCKET_BITS, 0)
        )
    return keys_df.withColumn("shift", shift).dropna()


def _find_bucket_by_rank(
    buckets: Sequence[_KeyBucket], rank: int
) -> tuple[_KeyBucket, int]:
    """Return the bucket containing the row at ``rank``, and the row's rank within that bucket."""
    offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
    index = bisect_right(offsets, rank) - 1
    return buckets[index], rank - offsets[index]
