"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Codes are split into ``m`` segments, each the key of its own hash table (Norouzi et al. 2012). Two
codes that differ in fewer than ``m * (r + 1)`` bits differ in at most ``r`` bits of some segment.
The search therefore probes all tables at radius 0, 1, 2 and so on, verifies candidates against the
full codes, and completes a query once its kth distance is below that bound.

Each table is partitioned into *cells* by the high bits of its key. A query is routed only to cells
within the radius, where the remaining radius is used to probe the low bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloss.llm import arrays, frames
from storeloss.llm.frames import Batches, materialize
from storeloss.operators.batches import to_matrix, to_vectors
from storeloss.operators.joins import join_lookup
from storeloss.session import get_shuffle_partitions
from storeloss.sources.local import create_local_df

_WORD_BITS = 64
_MAX_LOW_BITS = 16
_PROBE_BATCH_SIZE = 1 << 19


def sign_code(vector: Column) -> Column:
    """Encode a vector as one bit per component (set if positive), packed into 64-bit words.

    The result is null if the vector is null, empty, or contains a null or NaN component.
    """

    def pack_word(word_index: Column) -> Column:
        components = F.slice(vector, word_index * _WORD_BITS + 1, _WORD_BITS)
        bits = F.transform(
            components,
            lambda value, i: F.call_function("shiftleft", (value > 0).cast("long"), i),
        )
        return F.aggregate(
            bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    is_valid = F.forall(vector, lambda value: value.isNotNull() & ~F.isnan(value))
    word_indices = F.sequence(
        F.lit(0), F.ceil(F.size(vector) / _WORD_BITS).cast("int") - 1
    )
    return F.when(is_valid & (F.size(vector) > 0), F.transform(word_indices, pack_word))


@frames.settled
def nearest_codes(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    code_column: str = "code",
    cell_rows: int = 1 << 18,
) -> DataFrame:
    """Find the ``k`` nearest rows to each query by Hamming distance.

    The result has columns ``query_id``, ``rank``, ``neighbor_id`` and ``distance``.

    Both inputs need an id and a code (an array of longs); shorter codes are zero-padded. Ties are
    broken by the smaller id, and a query that also appears in ``rows`` matches itself. If there
    are fewer than ``k`` rows, all are returned, so an empty table gives an empty result. Rows and
    queries with a null id or code are dropped, and both inputs are deduplicated. Cells larger than
    ``cell_rows`` are split, which does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be 1 or more.")
    columns = F.col(id_column).cast("long").alias("id"), F.col(code_column).alias(
        "code"
    )
    rows, queries = (
        materialize(df.select(*columns).dropna().distinct()) for df in (rows, queries)
    )
    num_words = rows.union(queries).agg(F.max(F.size("code"))).first()[0] or 1
    padded_code = F.array(
        *(F.coalesce(F.get("code", i), F.lit(0)).cast("long") for i in range(num_words))
    )
    rows, queries = (df.withColumn("code", padded_code) for df in (rows, queries))

    # Among rows with the same code, only the k smallest ids can appear in a result.
    row_number = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    rows = materialize(
        rows.withColumn("place", row_number).filter(F.col("place") <= k).drop("place")
    )
    num_rows = rows.count()
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    layout = _Layout.of(num_rows, num_words, num_partitions)
    entries_per_partition = ceil(num_rows * len(layout.segments) / num_partitions) + 1
    index_df, cells_df = _build_index(
        rows, layout, min(cell_rows, entries_per_partition)
    )

    empty_matches = F.array().cast("array<struct<distance: int, id: long>>")
    pending_df = queries.select("code", empty_matches.alias("found")).distinct()
    radius = 0
    completed_dfs = [pending_df.limit(0)]
    while num_rows and not pending_df.isEmpty():
        probes_df = _build_probes(pending_df, cells_df, layout, radius, k)
        top_k_df = materialize(
            _merge_top_k(
                pending_df, _verify_candidates(index_df, probes_df, layout, k), k
            )
        )
        kth_distance = F.coalesce(
            F.get("found", min(k, num_rows) - 1)["distance"], F.lit(layout.bits)
        )
        is_complete = kth_distance < len(layout.segments) * (radius + 1)
        completed_dfs.append(top_k_df.filter(is_complete))
        pending_df = top_k_df.filter(~is_complete)
        radius = radius + 1

    results_df = join_lookup(
        queries, reduce(DataFrame.union, completed_dfs), ["code"], "id", "inner"
    )
    return results_df.select("id", F.posexplode("found")).selectExpr(
        "id AS query_id", "pos + 1 AS rank", "col.id AS neighbor_id", "col.distance"
    )


@dataclass(frozen=True)
class _Layout:
    """Segment layout of a code. Each segment is a (word index, shift, bit width) tuple."""

    bits: int
    segments: tuple[tuple[int, int, int], ...]
    low_bits: int

    @classmethod
    def of(cls, rows: int, num_words: int, num_partitions: int) -> "_Layout":
        """Choose segments of about log2(rows) bits (8 to 32) and at least one cell per task."""
        segments_per_word = max(2, round(_WORD_BITS / log2(max(rows, 256))))
        bit_ranges = list(
            pairwise(
                _WORD_BITS * i // segments_per_word
                for i in range(segments_per_word + 1)
            )
        )
        segments = tuple(
            (word, low, high - low)
            for word in range(num_words)
            for low, high in bit_ranges
        )
        low_bits = (
            _WORD_BITS // segments_per_word
            - ceil(num_partitions / len(segments)).bit_length()
        )
        return cls(
            num_words * _WORD_BITS, segments, min(max(low_bits, 0), _MAX_LOW_BITS)
        )

    def cells(self) -> Column:
        """Explode ``code`` into one row per ``segment``, with its high bits as ``cell``."""
        high_bits = (
            F.shiftrightunsigned(F.col("code")[word], shift + self.low_bits).bitwiseAND(
                (1 << bits - self.low_bits) - 1
            )
            for word, shift, bits in self.segments
        )
        return F.posexplode(F.array(*high_bits)).alias("segment", "cell")

    def low_keys(self, codes: np.ndarray, segment: int) -> np.ndarray:
        word, shift, _ = self.segments[segment]
        return (codes[:, word] >> shift) & ((1 << self.low_bits) - 1)


def _build_index(
    rows: DataFrame, layout: _Layout, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return index entries by cell and salt (``piece``), and salt counts (``pieces``) per cell."""
    entries_df = rows.select("id", "code", layout.cells())
    num_salts = F.ceil(F.count("*") / cell_rows).alias("pieces")
    cells_df = materialize(entries_df.groupBy("segment", "cell").agg(num_salts))
    joined_df = join_lookup(entries_df, cells_df, ["segment", "cell"], "id")
    return (
        joined_df.withColumn("piece", F.pmod(F.xxhash64("id"), "pieces")).drop(
            "pieces"
        ),
        cells_df,
    )


def _build_probes(
    queries: DataFrame, cells_df: DataFrame, layout: _Layout, radius: int, k: int
) -> DataFrame:
    """Replicate queries to cells within the radius. ``flips`` is the remaining low-bit radius."""
    probe_masks = [
        (segment, int(mask), radius - high_bit_flips)
        for segment, (_, _, bits) in enumerate(layout.segments)
        for high_bit_flips in range(max(0, radius - layout.low_bits), radius + 1)
        for mask in _masks_with_popcount(bits - layout.low_bits, high_bit_flips)
    ]
    # A segment has at most 16 high bits, so at most 65,536 masks.
    probe_masks = create_local_df(
        queries.sparkSession, probe_masks, "segment int, mask long, flips int"
    )
    max_distance = F.coalesce(
        F.get("found", k - 1)["distance"], F.lit(layout.bits)
    ).alias("bound")
    probes_df = (
        queries.select("code", max_distance, layout.cells())
        .join(F.broadcast(probe_masks), "segment")
        .withColumn("cell", F.col("cell").bitwiseXOR(F.col("mask")))
    )
    return (
        join_lookup(probes_df, cells_df, ["segment", "cell"], "code", "inner")
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .drop("mask", "pieces")
    )


def _verify_candidates(
    index_df: DataFrame, probes_df: DataFrame, layout: _Layout, k: int
) -> DataFrame:
    """Return each cell's top matches per query, buffering its entries and streaming its probes."""
    keys = ["segment", "cell", "piece"]
    combined_df = index_df.withColumn("flips", F.lit(-1)).unionByName(
        probes_df, allowMissingColumns=True
    )

    def probe_cells(batches: Batches) -> Batches:
        current_cell, entries, table = None, [], None
        for (*cell, flips), batch in frames.iter_key_runs(batches, [*keys, "flips"]):
            if cell != current_cell:
                current_cell, entries, table = cell, [], None
            if flips < 0:
                entries.append(batch)
            elif entries:
                table = table or _CellTable(pa.concat_batches(entries), layout, cell[0])
                yield from table.search(batch, flips, k)

    schema = "code array<long>, distance int, id long"
    return frames.map_batches(
        frames.cluster_by_keys(combined_df, keys, "flips"), probe_cells, schema
    )


def _merge_top_k(queries: DataFrame, matches_df: DataFrame, k: int) -> DataFrame:
    """Merge existing and new matches, keeping the top ``k`` for each query.

    Spark applies the rank limit within each task, before the matches are shuffled.
    """
    existing_df = queries.select("code", F.explode_outer("found").alias("find"))
    new_df = matches_df.select("code", F.struct("distance", "id").alias("find"))
    rank = F.dense_rank().over(
        Window.partitionBy("code").orderBy(F.asc_nulls_last("find"))
    )
    top_k_df = (
        existing_df.union(new_df).withColumn("rank", rank).filter(F.col("rank") <= k)
    )
    return top_k_df.groupBy("code").agg(
        F.sort_array(F.collect_set("find")).alias("found")
    )


class _CellTable:
    """One cell of a hash table, with entries indexed by the low bits of the segment."""

    def __init__(self, entries: pa.RecordBatch, layout: _Layout, segment: int):
        self.layout, self.segment = layout, segment
        codes = to_matrix(entries["code"])
        keys = layout.low_keys(codes, segment)
        order = np.argsort(keys)
        self.codes = codes[order]
        self.ids = entries["id"].to_numpy()[order]
        self.counts = np.bincount(keys, minlength=1 << layout.low_bits)
        self.starts = arrays.counts_to_offsets(self.counts)

    def search(self, queries: pa.RecordBatch, flips: int, k: int) -> Batches:
        """Yield each query's top ``k`` entries within its bound at low-bit distance ``flips``."""
        codes = to_matrix(queries["code"])
        max_distances = queries["bound"].to_numpy()
        for query_idx, entry_idx in self._candidates(
            self.layout.low_keys(codes, self.segment), flips
        ):
            differing_bits = (codes[query_idx] ^ self.codes[entry_idx]).view(np.uint64)
            distances = np.bitwise_count(differing_bits).sum(axis=1, dtype=np.int32)
            matches = np.flatnonzero(distances <= max_distances[query_idx])
            matches = matches[
                np.lexsort(
                    (
                        self.ids[entry_idx[matches]],
                        distances[matches],
                        query_idx[matches],
                    )
                )
            ]
            top_k = matches[
                np.arange(len(matches))
                - np.searchsorted(query_idx[matches], query_idx[matches])
                < k
            ]
            yield pa.record_batch(
                {
                    "code": to_vectors(codes[query_idx[top_k]]),
                    "distance": distances[top_k],
                    "id": self.ids[entry_idx[top_k]],
                }
            )

    def _candidates(
        self, keys: np.ndarray, flips: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        masks = _masks_with_popcount(self.layout.low_bits, flips)
        for query_chunk in arrays.chunk_by_weight(
            np.full(len(keys), len(masks)), _PROBE_BATCH_SIZE
        ):
            probe_keys = (keys[query_chunk, None] ^ masks).ravel()
            counts = self.counts[probe_keys]
            for probe_chunk in arrays.chunk_by_weight(counts, _PROBE_BATCH_SIZE):
                query_idx = query_chunk.start + (
                    probe_chunk.start + arrays.counts_to_run_ids(counts[probe_chunk])
                ) // len(masks)
                yield query_idx, arrays.concat_ranges(
                    self.starts[probe_keys[probe_chunk]], counts[probe_chunk]
                )


@cache
def _masks_with_popcount(bits: int, ones: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == ones)
