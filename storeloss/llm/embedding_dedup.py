"""Near-duplicate vector detection using Euclidean p-stable LSH and exact cosine verification.

On the unit sphere, cosine similarity ``c`` is Euclidean distance ``sqrt(2 - 2c)``, so similar
vectors are likely to share a bucket in at least one hash table. Large datasets need hundreds of
tables, which makes shuffling full vectors too expensive. Each bucket entry therefore holds only an
id and a 32-byte sketch, used to filter out unrelated collisions. Only the remaining candidates are
partitioned into blocks with their full vectors, and each pair is verified in exactly one tile.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.defaults import SEED
from storeloss.llm import frames, linking
from storeloss.llm.blocking import Blocking
from storeloss.llm.frames import Batches, materialize
from storeloss.llm.projections import HashTables, SignSketch
from storeloss.operators.batches import to_matrix, to_vectors
from storeloss.operators.joins import join_lookup
from storeloss.session import estimate_size_bytes

# Fraction of the false-negative budget allocated to the sketch filter.
_SKETCH_MISS_FRACTION = 0.1
_HASH_BATCH_SIZE = 512

# Each job shuffles as many hash tables as fit in this budget, or in twice the input size if larger.
_BYTES_PER_JOB = 1 << 30
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors whose double-precision cosine similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall`` for any input
    size. More similar pairs have higher recall, and pairs below the threshold are never linked.
    Hash key length grows with the input so that each vector collides with about ``bucket_rows``
    unrelated vectors per bucket. A task compares two blocks of about ``block_rows`` rows at a time;
    larger groups are split into several blocks without dropping any pairs.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked,
    nor are vectors of different dimensions. Repeated rows count as duplicates. Null ids sort last.
    Empty input produces empty output.
    """

    threshold: float = 0.9
    recall: float = 0.999
    bucket_rows: int = 128
    block_rows: int = 1024
    seed: int = SEED
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")

    def tables(self, vectors: int) -> HashTables:
        """Return LSH tables sized for the given number of distinct vectors."""
        miss_rate = (1 - self.recall) * (1 - _SKETCH_MISS_FRACTION)
        collision_rate = self.bucket_rows / max(vectors, 1)
        return HashTables.reaching(self.threshold, miss_rate, collision_rate, self.seed)

    def sketch(self) -> SignSketch:
        """Return the sign sketch used to prefilter candidate pairs within each bucket."""
        miss_rate = (1 - self.recall) * _SKETCH_MISS_FRACTION
        return SignSketch.reaching(self.threshold, miss_rate, self.seed + 1)

    def link(self, vectors: DataFrame) -> DataFrame:
        """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

        ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in
        the connected component, and ``kept`` flags the row with that id.
        """
        clusters = _find_duplicate_clusters(vectors, self)
        return clusters.select(
            frames.id_from_key("key").alias(self.id_column), *clusters.columns[1:]
        )


@frames.settled
def _find_duplicate_clusters(vectors: DataFrame, dedup: EmbeddingDedup) -> DataFrame:
    vector = F.col(dedup.vector_column)
    digest = F.concat(
        *(F.lpad(F.hex(F.xxhash64(F.lit(salt), vector)), 16, "0") for salt in (0, 1))
    )
    members = vectors.select(
        frames.row_key(dedup.id_column, vector),
        F.when(_is_finite_nonzero(vector), F.unhex(digest)).alias("digest"),
        vector.alias("vector"),
    )
    variants = materialize(linking.deduplicate_by_digest(members, "vector"))
    sizes = variants.select("node", F.lit(1).alias("size"))
    comparisons = Blocking.of(
        sizes, _candidates(variants, dedup), dedup.block_rows
    ).all_meetings()
    tiles = linking.into_tiles(
        variants.select("node", "copies", "vector").join(comparisons, "node")
    )
    links = materialize(_verify_candidates(tiles, dedup.threshold))
    return linking.assign_duplicate_clusters(
        materialize(members.drop("vector")), variants, links
    )


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


@frames.settled
def _candidates(variants: DataFrame, dedup: EmbeddingDedup) -> DataFrame:
    """Group each bucket's nodes by sketch matches; ``band`` is the smallest node in the group."""
    count, sketch = variants.count(), dedup.sketch()
    tables = dedup.tables(count)
    hashed = materialize(
        _hash_vectors(variants.select("node", "vector"), tables, sketch)
    )
    max_shuffle_bytes = max(_BYTES_PER_JOB, 2 * estimate_size_bytes(variants))
    tables_per_job = max(1, max_shuffle_bytes // (_ENTRY_BYTES * max(count, 1)))
    candidate_dfs = (
        materialize(
            _find_candidate_pairs(
                _build_bucket_tiles(hashed, start, tables_per_job, dedup.block_rows),
                sketch,
            )
        )
        for start in range(0, tables.count, tables_per_job)
    )
    return (
        reduce(DataFrame.union, candidate_dfs)
        .distinct()
        .withColumn("band", F.col("other"))
    )


def _hash_vectors(
    variants: DataFrame, tables: HashTables, sketch: SignSketch
) -> DataFrame:
    def hash_batches(batches: Batches) -> Batches:
        for batch in _batch_by_dimension(batches):
            normalized = _normalize_vectors(batch["vector"])
            sketches = to_vectors(sketch.of(normalized))
            buckets = to_vectors(tables.buckets(normalized))
            yield pa.record_batch(
                {"node": batch["node"], "sketch": sketches, "buckets": buckets}
            )

    schema = "node long, sketch array<long>, buckets array<long>"
    return frames.map_batches(variants, hash_batches, schema)


def _build_bucket_tiles(
    hashed: DataFrame, start: int, count: int, block_rows: int
) -> DataFrame:
    """Build tiles for all buckets in ``count`` hash tables, beginning at table index ``start``."""
    bucket = F.explode(F.slice("buckets", start + 1, count)).alias("bucket")
    entries = hashed.select("node", "sketch", bucket)
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    assignments = join_lookup(
        entries, materialize(block_counts.filter("blocks > 1")), ["bucket"], "node"
    ).withColumns(
        {
            "block": F.pmod(F.xxhash64("node"), num_blocks),
            "partners": F.sequence(F.lit(0), num_blocks - 1),
        }
    )
    return linking.into_tiles(assignments.drop("blocks"))


def _find_candidate_pairs(tiles: DataFrame, sketch: SignSketch) -> DataFrame:
    keys = ["bucket", "low", "high"]

    def compare_sketches(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sketches = to_matrix(tile["sketch"])
        return sketch.near(sketches[left], sketches[right])

    def prefilter_batches(batches: Batches) -> Batches:
        return (
            linking.spanning_edges(*matches)
            for matches in _iter_matching_pairs(batches, keys, compare_sketches)
        )

    return frames.map_batches(
        frames.cluster_by_keys(tiles, keys), prefilter_batches, "node long, other long"
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    keys = ["low", "high"]

    def compare_vectors(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        normalized = _normalize_vectors(tile["vector"])
        return normalized[left] @ normalized[right].T >= threshold

    def verify_batches(batches: Batches) -> Batches:
        return (
            linking.spanning_edges_with_counts(*matches)
            for matches in _iter_matching_pairs(batches, keys, compare_vectors)
        )

    return frames.map_batches(
        frames.cluster_by_keys(tiles, keys), verify_batches, linking.LINKS_SCHEMA
    )


def _iter_matching_pairs(
    batches: Batches, keys: Sequence[str], compare: Callable[..., np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each tile where ``compare`` finds matches, with their left and right row indices."""
    for (*_, low, high), tile in frames.iter_groups(batches, keys):
        if len(tile) > 1:
            left, right = linking.split_tile(tile, low, high)
            left_idx, right_idx = np.divmod(
                np.flatnonzero(compare(tile, left, right)), len(right)
            )
            unique_mask = (left_idx < right_idx) | (low != high)
            if unique_mask.any():
                yield tile, left[left_idx[unique_mask]], right[right_idx[unique_mask]]


def _batch_by_dimension(batches: Batches) -> Batches:
    """Split rows into small batches whose vectors all have the same dimension."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            rows = batch.filter(pc.equal(lengths, length))
            yield from pa.table(rows).to_batches(_HASH_BATCH_SIZE)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
