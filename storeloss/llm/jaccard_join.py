"""Self-join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

Documents whose signatures match on an entire band are candidates (Broder 1997; Indyk and Motwani
1998). Only ids are shuffled on the band hashes. Candidates are then assigned to blocks that
co-locate neighbours, so a text is shuffled once per block it has candidates in, rather than once
per band or pair. Each candidate pair is verified on its full n-gram sets in exactly one tile.

Exact duplicates are compared once, regardless of their count. Counting links among near-duplicates
takes time quadratic in their number; deduplicating them does not.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from storeloss.defaults import SEED
from storeloss.llm import arrays, frames, linking
from storeloss.llm.blocking import Blocking, find_shared_bands
from storeloss.llm.frames import Batches, materialize
from storeloss.operators.batches import to_matrix, to_vectors

_COLUMNS_PER_PRODUCT = 2048
_NGRAM_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose lowercased word n-grams have Jaccard similarity >= ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs with higher probability. Pairs below the threshold are never linked. ``max_hashes`` limits
    the signature length. ``block_ngrams`` sets the block size and does not affect the result.

    A text with fewer than ``ngram`` words forms a single n-gram. Null or blank texts are never
    linked. Repeated rows count as duplicates of each other. Null ids sort last.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 160
    block_ngrams: int = 1 << 20
    seed: int = SEED
    id_column: str = "doc_id"
    text_column: str = "text"

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) pair that meets the target recall."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows_per_band
            if (
                1 - (1 - collision_prob) ** (self.max_hashes // rows_per_band)
                >= self.recall
            ):
                return (
                    1
                    if collision_prob == 1
                    else ceil(log(1 - self.recall) / log1p(-collision_prob))
                ), rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )

    def link(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``n_links``, ``component_id`` and ``kept`` for each row.

        ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in
        the connected component, and ``kept`` marks the row with that id.
        """
        clusters_df = _find_duplicate_clusters(docs, self, count_links=True)
        return clusters_df.select(
            frames.id_from_key("key").alias(self.id_column), *clusters_df.columns[1:]
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each connected component of :meth:`link`.

        Large groups of near-duplicates are first connected with a few comparisons per text. After
        that, only candidate pairs that could merge two components are verified.
        """
        keyed_df = docs.select(
            frames.row_key(self.id_column, self.text_column), frames.row_struct()
        )
        duplicates_df = _find_duplicate_clusters(docs, self, count_links=False).filter(
            "NOT kept"
        )
        return (
            keyed_df.join(duplicates_df, "key", "left_anti")
            .dropDuplicates(["key"])
            .select("row.*")
        )


@frames.settled
def _find_duplicate_clusters(
    docs: DataFrame, join: JaccardJoin, count_links: bool
) -> DataFrame:
    key = frames.row_key(join.id_column, join.text_column)
    texts_df = docs.select(key, frames.sanitize_text(join.text_column))
    sketches_df = materialize(_compute_sketches(texts_df, join))
    distinct_df = materialize(
        linking.deduplicate_by_digest(sketches_df, "size", "bands")
    )

    def compute_edges(tile_assignments_df: DataFrame) -> DataFrame:
        nodes_df = distinct_df.select(
            F.col("first").alias("key"), "node", "copies", "bands"
        )
        candidates_df = materialize(nodes_df.join(tile_assignments_df, "node"))
        candidate_texts_df = (
            texts_df.join(candidates_df, "key").dropDuplicates(["key"]).drop("key")
        )
        return materialize(
            _verify_candidates(linking.into_tiles(candidate_texts_df), join)
        )

    blocking = Blocking.of(
        distinct_df, find_shared_bands(distinct_df), join.block_ngrams
    )
    edge_dfs = []
    if not count_links and blocking.is_crowded():
        edge_dfs.append(compute_edges(blocking.spanning_meetings()))
        blocking = blocking.knowing(edge_dfs[0].select("node", "other"))
    edge_dfs.append(compute_edges(blocking.all_meetings()))
    clusters_df = linking.assign_duplicate_clusters(
        sketches_df, distinct_df, reduce(DataFrame.union, edge_dfs)
    )
    return clusters_df if count_links else clusters_df.drop("n_links")


def _compute_sketches(texts_df: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compute the ``digest``, ``size`` and LSH band hashes (``bands``) of each n-gram set."""
    num_bands, rows_per_band = join.banding()
    multipliers = (
        np.random.default_rng(join.seed).integers(
            1 << 32, size=num_bands * rows_per_band
        )
        | 1
    )

    def sketch_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_text_size(batches):
            sets = ngram_sets(batch["text"], join.ngram)
            sizes = np.array([len(ngrams) for ngrams in sets])
            signatures = _compute_minhash_signatures(
                sets, sizes, multipliers.astype(np.uint32)
            )
            digests = [
                xxh3_128_digest(ngrams) if len(ngrams) else None for ngrams in sets
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": pa.array(digests, pa.binary()),
                    "size": sizes,
                    "bands": to_vectors(
                        arrays.hash_tuples(
                            signatures.reshape(-1, num_bands, rows_per_band)
                        )
                    ),
                }
            )

    schema = (
        "key struct<id: long, hash: long>, digest binary, size long, bands array<long>"
    )
    return frames.map_batches(texts_df, sketch_batches, schema)


def _verify_candidates(tiles_df: DataFrame, join: JaccardJoin) -> DataFrame:
    def verify_tiles(batches: Batches) -> Batches:
        for (low, high), tile in frames.iter_groups(batches, ["low", "high"]):
            left, right = linking.split_tile(tile, low, high)
            bands = to_matrix(tile["bands"])
            candidate_mask = (bands[left, None] == bands[right]).any(axis=2)
            src, dst = np.nonzero(
                np.triu(candidate_mask, 1) if low == high else candidate_mask
            )
            if not len(src):
                continue

            chunks = arrays.split_batches_by_text_size([tile])
            sets = [
                ngrams
                for chunk in chunks
                for ngrams in ngram_sets(chunk["text"], join.ngram)
            ]
            sizes = np.array([len(ngrams) for ngrams in sets])
            intersection_sizes = _compute_intersection_sizes(sets, sizes, left, right)[
                src, dst
            ]
            src, dst = left[src], right[dst]
            is_similar = (
                intersection_sizes / (sizes[src] + sizes[dst] - intersection_sizes)
                >= join.threshold
            )
            if is_similar.any():
                yield linking.spanning_edges_with_counts(
                    tile, src[is_similar], dst[is_similar]
                )

    return frames.map_batches(
        frames.cluster_by_keys(tiles_df, ["low", "high"]),
        verify_tiles,
        linking.LINKS_SCHEMA,
    )


def ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's n-grams."""
    words = arrays.Words.of(pc.utf8_lower(texts))
    # Zero-pad each text so n-grams never cross into the next one and short texts form one n-gram.
    offsets = arrays.counts_to_offsets(words.counts + ngram_size)
    padded = np.zeros(offsets[-1] + ngram_size, np.uint64)
    word_hashes = arrays.hash_strings(words.vocabulary)[words.codes]
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = word_hashes
    hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(ngram_size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + padded[i : i + len(hashes)]
    hashes = arrays.mix64(hashes)
    counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(offsets, counts)
    )
    return [
        np.append(ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]])
        for ngrams in sorted_hashes
    ]


def _compute_minhash_signatures(
    sets: list[np.ndarray], sizes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return each set's minimum under each permutation (an odd multiplier modulo 2**32)."""
    signatures = np.zeros((len(sets), len(multipliers)), np.uint32)
    nonempty_rows = np.flatnonzero(sizes)
    for chunk in arrays.chunk_by_weight(sizes[nonempty_rows], _NGRAM_CHUNK_SIZE):
        rows = nonempty_rows[chunk]
        values = np.concatenate([sets[row] for row in rows]).astype(np.uint32)
        offsets = arrays.counts_to_offsets(sizes[rows])[:-1]
        min_hashes = [
            np.minimum.reduceat(values * multiplier, offsets)
            for multiplier in multipliers
        ]
        signatures[rows] = np.transpose(min_hashes)
    return signatures


def _compute_intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute left-right intersection sizes, except self-pairs, by incidence matrix products."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_run_start = arrays.run_start_mask(values[order])
    is_repeated = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = arrays.counts_to_run_ids(sizes)[order[is_repeated]]
    columns = np.cumsum(is_run_start[is_repeated]) - 1
    chunk_ids, columns = np.divmod(columns, _COLUMNS_PER_PRODUCT)
    intersection_sizes = np.zeros((len(left), len(right)))
    for start, end in pairwise(
        [*np.flatnonzero(arrays.run_start_mask(chunk_ids)), len(rows)]
    ):
        incidence = np.zeros((len(sets), columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes
