"""Shared helpers for similarity joins: exact deduplication, tiled comparisons and clustering.

Rows with identical content are deduplicated into one *variant*, a graph ``node`` whose row count is
``copies``. Variants are partitioned into blocks of bounded size, and a task compares one pair of
blocks, a *tile*, at a time. A tile emits a link count and one spanning edge per variant, which
avoids materializing every pair in a cluster of near-duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloss.llm.components import connected_components
from storeloss.llm.frames import id_from_key, materialize
from storeloss.operators.joins import join_lookup

LINKS_SCHEMA = "node long, other long, links long"


def deduplicate_by_digest(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per non-null ``digest``, with its minimum ``key`` as ``first``.

    The ``node`` IDs are stable only after the result has been materialized.
    """
    variants = (
        records.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("key").alias("first"),
            F.count("*").alias("copies"),
            *(F.first(column).alias(column) for column in extra_columns),
        )
    )
    return variants.withColumn("node", F.monotonically_increasing_id())


def into_tiles(variants: DataFrame) -> DataFrame:
    """Replicate each variant to the (``low``, ``high``) tiles of its ``block`` and ``partners``."""
    exploded = variants.withColumn("partners", F.explode("partners"))
    tile_keys = {
        "low": F.least("block", "partners"),
        "high": F.greatest("block", "partners"),
    }
    return exploded.withColumns(tile_keys).drop("partners")


def split_tile(
    tile: pa.RecordBatch, low: int, high: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's two blocks, which are identical if ``low == high``."""
    blocks = tile["block"].to_numpy()
    return np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)


def spanning_edges(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Map each ``node`` to ``other``, the minimum node of its connected component in the tile.

    Each input link connects rows ``left[i]`` and ``right[i]``. Unlinked rows are omitted.
    """
    nodes = tile["node"].to_numpy()
    roots = _find_local_roots(len(tile), left, right)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    is_linked = np.bincount(roots)[roots] > 1
    return pa.record_batch(
        {"node": nodes[is_linked], "other": min_nodes[roots[is_linked]]}
    )


def spanning_edges_with_counts(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return :func:`spanning_edges` with a ``links`` count per node. Pass each link only once."""
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)]
    ).astype(np.int64)
    return spanning_edges(tile, left, right).append_column(
        "links", pa.array(link_counts[link_counts > 0])
    )


def assign_duplicate_clusters(
    records: DataFrame, variants: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return ``key``, ``n_links``, ``component_id`` and ``kept`` for each record.

    All inputs must already be materialized.
    """
    roots = connected_components(edges.select("node", "other"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_variants = materialize(
        variants.join(link_counts, "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    representatives = materialize(
        linked_variants.groupBy("root").agg(F.min("first").alias("leader"))
    )
    clusters = materialize(
        join_lookup(linked_variants, representatives, ["root"], "first").drop(
            "root", "first"
        )
    )
    clustered_records = join_lookup(
        records.select("key", "digest"), clusters, ["digest"], "key"
    )
    return clustered_records.withColumn("leader", F.coalesce("leader", "key")).select(
        "key",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        id_from_key("leader").alias("component_id"),
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def _find_local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
