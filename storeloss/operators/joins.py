"""Skew-aware joins between a fact table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloss.defaults import SEED
from storeloss.functions.numbers import all_present
from storeloss.session import estimate_size_bytes, get_shuffle_partitions
from storeloss.sources.local import collect_bounded, create_local_df

# A key is salted once it exceeds one bucket, which is a fraction of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_BUCKET = 200


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup``, which has one row per key, onto ``facts``.

    The lookup is broadcast if it fits within the session's broadcast threshold. Otherwise skewed
    keys are salted: their fact rows are distributed by the hash of ``spread_by``, and only their
    lookup rows are replicated. Both strategies return the same result as a plain join.

    Detecting skewed keys requires scanning ``facts`` up front. If that is expensive, pass a
    materialized table with a similar key distribution as ``keys_from``.
    """
    keys = list(keys)
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    num_buckets = (
        get_shuffle_partitions(facts.sparkSession) * _SALT_BUCKETS_PER_PARTITION
    )
    skewed_keys = _find_skewed_keys(
        facts if keys_from is None else keys_from, keys, num_buckets
    )
    if skewed_keys is None:
        return facts.join(lookup, keys, how)

    # Rows with a null join key never match, so they can be spread across all buckets.
    num_salts = F.when(
        all_present(facts, keys), F.coalesce("_salts", F.lit(1))
    ).otherwise(num_buckets)
    fact_salt = F.pmod(F.xxhash64(spread_by), num_salts)
    lookup_salt = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    salted_facts, salted_lookup = (
        df.join(F.broadcast(skewed_keys), keys, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
        for df, salt in ((facts, fact_salt), (lookup, lookup_salt))
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def can_broadcast(df: DataFrame) -> bool:
    """Whether the planner sizes ``frame`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _find_skewed_keys(
    facts: DataFrame, keys: list[str], num_buckets: int
) -> DataFrame | None:
    """Return the keys that need multiple salt buckets and their bucket counts, or None if none do.

    At most about ``num_buckets`` keys can qualify. They are detected from a sample, which affects
    only how rows are distributed, not the join result.
    """
    row_count = facts.count()
    sample_size = num_buckets * _SAMPLED_ROWS_PER_BUCKET
    sample = facts.select(*keys).sample(sample_size / max(row_count, sample_size), SEED)
    salt_counts = sample.groupBy(*keys).agg(
        F.ceil(F.count("*") / _SAMPLED_ROWS_PER_BUCKET).alias("_salts")
    )
    skewed = collect_bounded(
        salt_counts.filter("_salts > 1"), 2 * num_buckets, "frequent keys"
    )
    return (
        create_local_df(facts.sparkSession, skewed, salt_counts.schema)
        if skewed
        else None
    )
