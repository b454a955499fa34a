"""Connected components by hooking and pointer jumping, in a logarithmic number of joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloss.llm.frames import materialize
from storeloss.operators.joins import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected edges (``node``, ``other``).

    The root is the smallest node in the component and has no row of its own.
    """
    forests = []
    edges = materialize(_canonicalize_edges(edges))
    while not edges.isEmpty():
        forests.append(find_neighbourhoods(edges))
        contracted = with_root(edges, forests[-1], "node", "high", spread_by="other")
        contracted = with_root(
            contracted, forests[-1], "other", "low", spread_by="node", keys_from=edges
        )
        edges = materialize(
            _canonicalize_edges(contracted.selectExpr("high AS node", "low AS other"))
        )
    if len(forests) > 1:
        return _compress_paths(reduce(DataFrame.union, forests))
    return forests[0] if forests else edges.toDF("node", "root")


def find_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` reached by repeatedly following the smallest neighbour.

    Edges must satisfy ``other < node``. Nodes with the same root are connected, but a component may
    have several roots.
    """
    return _compress_paths(
        materialize(edges.groupBy("node").agg(F.min("other").alias("root")))
    )


def with_root(
    df: DataFrame,
    forest: DataFrame,
    node_column: str,
    output_column: str,
    **join_options
) -> DataFrame:
    """Add each node's root as ``output_column``; a node missing from ``forest`` is its own root."""
    lookup = forest.select(
        F.col("node").alias(node_column), F.col("root").alias(output_column)
    )
    joined = join_lookup(df, lookup, [node_column], **join_options)
    return joined.withColumn(output_column, F.coalesce(output_column, node_column))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter("node != other").select(*endpoints).distinct()


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        grandparents = materialize(
            with_root(forest, forest, "root", "above", spread_by="node")
        )
        forest = grandparents.select("node", F.col("above").alias("root"))
        if grandparents.filter("root != above").isEmpty():
            return forest
