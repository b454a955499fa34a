"""Weighted source mixing by capped water-filling, using only DataFrame functions.

A source allocated 1.6 times its size is included once in full, then its documents are sampled in a
seeded random order until they add another 0.6 of its word count. This reduces to one small sampling
rule per source, which is applied without shuffling the texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloss.defaults import SEED
from storeloss.llm import frames
from storeloss.llm.frames import materialize
from storeloss.operators.joins import join_lookup
from storeloss.operators.ordering import with_index
from storeloss.session import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class SourceMix:
    """Allocates ``volume`` times the corpus word count across sources in proportion to ``weights``.

    If ``weights`` is a mapping, unlisted sources get zero weight. If it is a sequence, its values
    are assigned cyclically to the sources in code point order. Each source is capped at
    ``max_epochs`` times its size. The excess is redistributed to the other sources, and the mix is
    smaller if none has capacity. Documents are never split, so a source deviates from its target by
    at most half a document.

    Null is treated as a regular source and sorts last. Null or blank text has zero words. Rows with
    the same ID and text are all counted, but are sampled together as one document. Empty input
    produces an empty mix. The result does not depend on partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = SEED
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "Give weights and a volume of 0 or more, and epochs above 0."
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        Columns: ID, source, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.
        """
        sizes = materialize(self._sizes(docs))
        return join_lookup(
            sizes, _build_sampling_rules(sizes, self), ["pool"], "draw"
        ).select(
            F.col("id").alias(self.id_column),
            F.col("source").alias(self.source_column),
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
            (_copy_count() * F.col("size")).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, each repeated as many times as it is sampled.

        Rows are emitted epoch by epoch to keep a document apart from its own repeats.
        """
        sizes = materialize(self._sizes(docs))
        keyed_docs = docs.select(frames.row_struct(), *self._pool_and_draw())
        docs_with_rules = join_lookup(
            keyed_docs,
            _build_sampling_rules(sizes, self),
            ["pool"],
            "draw",
            keys_from=sizes,
        )
        epochs = (
            docs_with_rules.filter(_copy_count() > epoch)
            for epoch in range(ceil(self.max_epochs))
        )
        return reduce(DataFrame.union, epochs).select("row.*")

    def targets(self, sources: DataFrame) -> DataFrame:
        """Add a ``target`` word count to a DataFrame with one ``source_size`` per ``source``.

        Each iteration clamps the allocations that exceed their cap and redistributes the remainder
        to the other sources by weight, until none exceeds its cap. An iteration is one aggregation
        that returns the words per unit of weight, so this scales to any number of sources.
        """
        weighted = self._weighted(materialize(sources))
        source_size = F.col("source_size")
        cap = source_size * float(self.max_epochs)
        words_per_weight = 0.0
        while True:
            allocation = F.col("weight") * words_per_weight
            remaining_words = F.sum(source_size) * self.volume - F.sum(
                F.when(allocation > cap, cap).otherwise(0)
            )
            uncapped_weight = F.sum(F.when(allocation <= cap, F.col("weight")))
            next_words_per_weight = weighted.agg(
                F.try_divide(remaining_words, uncapped_weight)
            ).first()[0]
            if (
                next_words_per_weight is None
                or next_words_per_weight <= words_per_weight
            ):
                return weighted.select(
                    *sources.columns, F.least(cap, allocation).alias("target")
                )
            words_per_weight = next_words_per_weight

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_cases = (
                F.when(F.col("source").eqNullSafe(source), float(weight))
                for source, weight in self.weights.items()
            )
            return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        weight_array = F.lit([float(weight) for weight in self.weights])
        indexed_sources = with_index(
            sources, [F.col("source").asc_nulls_last()], "place"
        )
        weight_index = (F.col("place") % len(self.weights)).cast("int")
        return indexed_sources.withColumn("weight", F.get(weight_array, weight_index))

    def _pool_and_draw(self) -> tuple[Column, Column]:
        """Return a non-null source join key (``pool``) and a seeded random sort key (``draw``)."""
        source_key = F.coalesce(F.concat(F.lit("+"), self.source_column), F.lit(""))
        sort_key = F.xxhash64(
            F.lit(self.seed), F.col(self.id_column).cast("long"), self.text_column
        )
        return source_key.alias("pool"), sort_key.alias("draw")

    def _sizes(self, docs: DataFrame) -> DataFrame:
        word_count = F.coalesce(
            F.regexp_count(self.text_column, F.lit(WORD_PATTERN)), F.lit(0)
        )
        return docs.select(
            F.col(self.id_column).alias("id"),
            F.col(self.source_column).alias("source"),
            word_count.cast("long").alias("size"),
            *self._pool_and_draw(),
        )


def _copy_count() -> Column:
    is_sampled = (F.col("draw") < F.col("cutoff")) | (F.col("draw") == F.col("filler"))
    return F.col("whole") + F.when(is_sampled, 1).otherwise(0)


@frames.settled
def _build_sampling_rules(sizes: DataFrame, mix: SourceMix) -> DataFrame:
    """Build one sampling rule per source, with its number of full epochs as ``whole``.

    Rows whose ``draw`` is below ``cutoff`` or equal to ``filler`` get one extra copy.
    """
    sources = sizes.groupBy("pool", "source").agg(F.sum("size").alias("source_size"))
    targets = materialize(
        mix.targets(sources)
        .withColumn(
            "whole", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("wanted", F.expr("target - whole * source_size"))
        .drop("source")
    )

    # Find the hash range containing each source's cutoff first, so only that range needs sorting.
    range_bits = get_shuffle_partitions(sizes.sparkSession).bit_length() + 4
    bucketed_sizes = sizes.withColumn(
        "range", F.shiftright("draw", 64 - range_bits)
    ).drop("id", "source")
    cutoff_ranges = _find_quota_cutoffs(
        bucketed_sizes, targets.filter("wanted > 0"), ["pool"], "range"
    )
    cutoffs = _find_quota_cutoffs(
        bucketed_sizes, cutoff_ranges, ["pool", "range"], "draw"
    )
    cutoffs = cutoffs.withColumnRenamed("draw", "cutoff")

    fillers = (
        join_lookup(bucketed_sizes, cutoffs, ["pool"], "draw", "inner")
        .filter("draw >= cutoff AND size < 2 * wanted")
        .groupBy("pool", "draw", "wanted")
        .agg(F.abs(F.sum("size") - F.col("wanted")).alias("miss"))
        .filter("miss < wanted")
        .groupBy("pool")
        .agg(F.min(F.struct("miss", "draw"))["draw"].alias("filler"))
    )
    return targets.join(cutoffs.drop("wanted"), "pool", "left").join(
        fillers, "pool", "left"
    )


def _find_quota_cutoffs(
    bucketed_sizes: DataFrame,
    quotas: DataFrame,
    join_keys: list[str],
    order_column: str,
) -> DataFrame:
    """Find the first ``order_column`` value at which each source's running total exceeds its quota.

    The returned ``wanted`` is the word quota that remains just before that value.
    """
    totals = (
        join_lookup(
            bucketed_sizes,
            quotas.select(*join_keys, "wanted"),
            join_keys,
            "draw",
            "inner",
        )
        .groupBy("pool", order_column, "wanted")
        .agg(F.sum("size").alias("size"))
    )
    preceding_words = F.sum("size").over(
        Window.partitionBy("pool").orderBy(order_column)
    ) - F.col("size")
    remaining_quotas = totals.withColumn("wanted", F.col("wanted") - preceding_words)
    return materialize(
        remaining_quotas.filter("wanted >= 0 AND wanted < size").drop("size")
    )
