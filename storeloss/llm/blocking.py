"""Partition LSH candidates into blocks and determine which blocks to compare.

Variants that share bands form a neighbourhood. Each neighbourhood is one block, or is split into
several if it is oversized. The ``*_meetings`` methods return comparison plans: each row holds a
``node``, its ``block``, and the blocks to compare it against (``partners``).
"""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloss.llm.components import connected_components, find_neighbourhoods
from storeloss.llm.frames import materialize
from storeloss.operators.joins import join_lookup

_MAX_VARIANTS_PER_BLOCK = 1024
_NO_COMPONENT = -1

# Up to this many blocks, an all-pairs comparison costs about the same as an extra pruning pass.
_FEW_PIECES = 8


def find_shared_bands(variants: DataFrame) -> DataFrame:
    """Return a row per ``node`` and shared ``band``, with the band's smallest node as ``other``."""
    entries = variants.select("node", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("node").alias("other"), F.count("*").alias("size")
    )
    buckets = materialize(buckets.filter("size > 1").drop("size"))
    return materialize(join_lookup(entries, buckets, ["band"], "node", "inner"))


@dataclass(frozen=True)
class Blocking:
    """Assigns nodes to blocks with a total weight of up to roughly ``block_weight`` each.

    ``shared`` holds each node's shared bands, and ``homes`` holds its neighbourhood, weight and
    component.
    """

    shared: DataFrame
    homes: DataFrame
    block_weight: int

    @classmethod
    def of(cls, sizes: DataFrame, shared_bands: DataFrame, block_weight: int) -> Self:
        """Build from ``node`` sizes and a materialized table like :func:`find_shared_bands`'s."""
        assignments = (
            sizes.join(shared_bands, "node", "left_semi")
            .join(
                find_neighbourhoods(shared_bands.filter("other < node")), "node", "left"
            )
            .select(
                "node",
                F.coalesce("root", "node").alias("root"),
                F.greatest(
                    "size", F.lit(block_weight // _MAX_VARIANTS_PER_BLOCK)
                ).alias("weight"),
                F.lit(_NO_COMPONENT).alias("component"),
            )
        )
        return cls(shared_bands.drop("other"), materialize(assignments), block_weight)

    def is_crowded(self) -> bool:
        """Return whether any neighbourhood has enough blocks for :meth:`spanning_meetings`."""
        return not self._pieces.filter(F.col("pieces") > _FEW_PIECES).isEmpty()

    def all_meetings(self) -> DataFrame:
        """Plan comparisons for all pairs that share a band and are not known to be connected."""
        band_blocks = materialize(
            self.shared.join(self._blocks.select("node", "component", "block"), "node")
        )
        cells = F.collect_set(F.struct("component", "block")).alias("cells")
        component = F.col("component")
        unconnected = F.filter(
            "cells",
            lambda cell: (component == _NO_COMPONENT) | (cell.component != component),
        )
        band_partners = materialize(
            band_blocks.groupBy("band")
            .agg(cells)
            .withColumn("component", F.explode(F.array_distinct("cells.component")))
            .select("band", "component", unconnected["block"].alias("partners"))
        )
        return (
            join_lookup(band_blocks, band_partners, ["band", "component"], "node")
            .groupBy("node", "block")
            .agg(
                F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partners")
            )
        )

    def spanning_meetings(self) -> DataFrame:
        """Plan comparisons along a binary tree of blocks for each very large neighbourhood."""
        index = F.col("piece")
        adjacent = F.array_distinct(
            F.array(index, F.shiftright(index, 1), 2 * index, 2 * index + 1)
        )
        in_range = F.filter(adjacent, lambda other: other < F.col("pieces"))
        partners = F.transform(
            in_range, lambda other: F.xxhash64("root", "component", other)
        )
        oversized = self._blocks.filter(F.col("pieces") > _FEW_PIECES)
        return oversized.select("node", "block", partners.alias("partners"))

    def knowing(self, edges: DataFrame) -> Self:
        """Give each large component of ``edges`` dedicated blocks to skip comparisons within it."""
        roots = connected_components(edges).withColumnRenamed("root", "found")
        assignments = self.homes.join(roots, "node", "left")
        assignments = materialize(
            assignments.withColumn("found", F.coalesce("found", "node")).drop(
                "component"
            )
        )
        large_components = (
            assignments.groupBy("found")
            .agg(F.sum("weight").alias("weight"))
            .filter(F.col("weight") > self.block_weight)
            .selectExpr("found", "found AS component")
        )
        assignments = join_lookup(
            assignments, materialize(large_components), ["found"], "node"
        ).select(
            "node",
            F.coalesce("component", "root").alias("root"),
            "weight",
            F.coalesce("component", F.lit(_NO_COMPONENT)).alias("component"),
        )
        return replace(self, homes=materialize(assignments))

    @cached_property
    def _pieces(self) -> DataFrame:
        num_blocks = F.ceil(F.sum("weight") / self.block_weight).alias("pieces")
        return materialize(
            self.homes.groupBy("root", "component").agg(num_blocks).filter("pieces > 1")
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        return (
            join_lookup(self.homes, self._pieces, ["root", "component"], "node")
            .withColumn(
                "piece", F.pmod(F.xxhash64("node"), F.coalesce("pieces", F.lit(1)))
            )
            .withColumn("block", F.xxhash64("root", "component", "piece"))
        )
