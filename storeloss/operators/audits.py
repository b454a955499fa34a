"""Data quality reports. Each scans the fact table once and reduces it before the first shuffle."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.columns import (
    ACCOUNT,
    AREA_FEATURES,
    CATEGORY,
    DATE_COLUMNS,
    ITEM,
    STORE,
    VISIT,
    ZIP,
)
from storeloss.functions.dates import parse_timestamp
from storeloss.functions.literals import array_literal
from storeloss.functions.numbers import all_present
from storeloss.functions.postal import zip_to_string
from storeloss.operators.cleaning import with_rejection_reason, nan_to_null
from storeloss.operators.enrichment import (
    join_by_city,
    join_by_zip,
    missing_metric_reason,
)
from storeloss.operators.history import top_n_per_key
from storeloss.operators.inputs import LAG_PERIODS
from storeloss.operators.summaries import fill_missing_groups
from storeloss.sources.storage import materialize


def get_rejected_lines(raw_df: DataFrame, zip_metrics_df: DataFrame) -> DataFrame:
    """Return raw lines rejected by cleaning or enrichment, unchanged, with the first ``reason``."""
    flagged_df = join_by_zip(with_rejection_reason(raw_df), zip_metrics_df)
    reason = F.coalesce("reason", missing_metric_reason())
    flagged_df = flagged_df.drop(*DATE_COLUMNS).withColumnsRenamed(
        {f"{date}_text": date for date in DATE_COLUMNS}
    )
    return flagged_df.select(*raw_df.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact counts of missing, distinct and most frequent values, one row per column.

    Columns of the same type are profiled together, which preserves types and reads each column
    once. Partial aggregation means that even a very frequent value shuffles only one row per task.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)

    def profile(columns: list[str]) -> DataFrame:
        values_df = nan_to_null(df.select(*columns)).select(
            F.posexplode(F.array(*columns))
        )
        counts_df = values_df.groupBy("pos", "col").agg(F.count("*").alias("n"))
        name = F.get(array_literal(columns, "string"), "pos").alias("column_name")
        return counts_df.groupBy("pos").agg(
            name,
            F.expr("sum(n) AS row_count"),
            F.expr("sum(if(col IS NULL, n, 0)) AS missing_count"),
            F.expr("count(col) AS distinct_count"),
            F.expr("max(if(col IS NULL, 0, n)) AS top_count"),
        )

    report_df = reduce(DataFrame.union, map(profile, columns_by_type.values())).drop(
        "pos"
    )
    report_df = fill_missing_groups(report_df, "column_name", df.columns)
    return report_df.withColumn("is_constant", F.col("distinct_count") == 1)


def redundancy_assumptions() -> dict[str, Column]:
    """Return, per column, the predicate that raw lines must satisfy for it to be redundant."""
    time_diff = F.col("pog_version_timestamp") - parse_timestamp(VISIT)
    return {
        "address3": F.col("address3") == F.col("address2"),
        "duration": F.col("duration") == 0,
        "dist_customer_id": F.col("dist_customer_id") == -1,
        "pog_version_timestamp": F.floor(time_diff.cast("decimal(20, 6)")) == 0,
    }


def audit_assumptions(df: DataFrame, assumptions: Mapping[str, Column]) -> DataFrame:
    """Count the rows where each column's assumption evaluates to true, false or null."""
    count_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(check).alias("holding_rows"),
            F.count_if(~check).alias("breaking_rows"),
            F.count_if(check.isNull()).alias("unknown_rows"),
        )
        for name, check in zip(assumptions, map(F.col, assumptions))
    )
    checks_df = df.select(*(check.alias(name) for name, check in assumptions.items()))
    report_df = checks_df.agg(F.array(*count_structs).alias("tallies")).select(
        F.inline("tallies")
    )
    return report_df.withColumn("safe_to_drop", F.col("breaking_rows") == 0)


@dataclass(frozen=True)
class Lookup:
    """A lookup table, its key columns, and the matching foreign key columns in the fact table."""

    table: DataFrame
    keys: Sequence[str]
    line_keys: Sequence[str]


def audit_lookup_keys(lines_df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Count null, duplicate and unused keys, and matched and unmatched lines, per lookup table.

    Lookup keys and foreign keys are unioned and aggregated rather than joined, which avoids
    fan-out from duplicate keys and join skew from hot keys.
    """

    def tag_key(name: str, key_cols: Sequence[str]) -> Column:
        key = F.array(*(F.col(column).cast("string") for column in key_cols))
        return F.struct(F.lit(name).alias("table_name"), key.alias("key"))

    foreign_keys = sorted(
        {column for lookup in lookups.values() for column in lookup.line_keys}
    )
    key_refs = F.array(
        *(tag_key(name, lookup.line_keys) for name, lookup in lookups.items())
    )
    usage_df = lines_df.groupBy(*foreign_keys).count()
    usage_df = usage_df.select(
        F.inline(key_refs), F.lit(0).alias("listed"), F.col("count").alias("used")
    )
    lookup_key_dfs = (
        lookup.table.select(
            F.inline(F.array(tag_key(name, lookup.keys))), F.lit(1), F.lit(0)
        )
        for name, lookup in lookups.items()
    )
    key_counts_df = (
        reduce(DataFrame.union, lookup_key_dfs, usage_df)
        .groupBy("table_name", "key")
        .agg(F.sum("listed").alias("listed"), F.sum("used").alias("used"))
        .withColumn(
            "valid", F.expr("listed > 0 AND forall(key, part -> part IS NOT NULL)")
        )
    )
    report_df = key_counts_df.groupBy("table_name").agg(
        F.expr("sum(listed) AS row_count"),
        F.expr("sum(if(valid, 0, listed)) AS null_key_rows"),
        F.expr("count_if(valid) AS distinct_keys"),
        F.expr("count_if(valid AND listed > 1) AS repeated_keys"),
        F.expr("count_if(valid AND used = 0) AS unused_keys"),
        F.expr("sum(if(valid, used, 0)) AS matched_rows"),
        F.expr("sum(if(valid, 0, used)) AS unmatched_rows"),
    )
    return fill_missing_groups(report_df, "table_name", list(lookups))


def audit_store_keys(lines_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Compute exact distinct counts per store address and check its ZIP against the directory.

    The directory's ZIP code is unioned in as an extra value for the address, so the aggregation
    that counts the lines' ZIP codes also performs the comparison.
    """
    count_cols = {
        "visits": VISIT,
        "items": ITEM,
        "outlets": "ship_id",
        "accounts": ACCOUNT,
        "zips": ZIP,
    }
    positions = {name: index for index, name in enumerate(count_cols)}
    normalized_df = lines_df.withColumns(
        {ZIP: zip_to_string(ZIP), VISIT: F.expr(f"string({VISIT}_int)")}
    )
    observed_df = normalized_df.select(
        STORE, F.posexplode(F.array(*count_cols.values())), F.lit(False).alias("listed")
    )
    directory_zips_df = directory_df.select(
        STORE, F.lit(positions["zips"]), ZIP, F.lit(True)
    )
    distinct_df = (
        observed_df.union(directory_zips_df)
        .groupBy(STORE, "pos", "col")
        .agg(F.expr("count_if(NOT listed) AS n"), F.expr("any(listed) AS listed"))
    )
    report_df = distinct_df.groupBy(STORE).agg(
        F.expr("sum(n) FILTER (WHERE pos = 0) AS row_count"),
        *(
            F.expr(f"count_if(pos = {positions[name]} AND n > 0) AS {name}")
            for name in count_cols
        ),
        F.expr("any(listed) AS in_directory"),
        F.expr("any(n > 0) FILTER (WHERE listed AND col IS NOT NULL) AS zip_agrees"),
    )
    return report_df.filter("row_count > 0")


def count_attrition(
    raw_df: DataFrame, zip_metrics_df: DataFrame, city_crime_df: DataFrame
) -> DataFrame:
    """Count lines remaining per account after cleaning, enrichment, the crime join and lagging.

    Lagging drops exactly the first two visits per store and category, so those visits are looked up
    instead of computing the lags.
    """
    flagged_df = join_by_city(
        join_by_zip(with_rejection_reason(raw_df), zip_metrics_df), city_crime_df
    )
    is_clean = F.isnull("reason")
    is_enriched = is_clean & all_present(flagged_df, AREA_FEATURES)
    visit_keys = [STORE, CATEGORY, VISIT]
    account = F.coalesce(F.col(ACCOUNT).cast("string"), F.lit("unknown"))
    counts_df = materialize(
        flagged_df.groupBy(account.alias(ACCOUNT), *visit_keys).agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_clean).alias("clean_rows"),
            F.count_if(is_enriched).alias("enriched_rows"),
            F.count_if(is_enriched & F.isnotnull("crime_rate")).alias("crime_rows"),
        )
    )
    clean_visits_df = counts_df.filter("clean_rows > 0").select(*visit_keys).distinct()
    first_visits_df = top_n_per_key(
        clean_visits_df, [STORE, CATEGORY], [VISIT], LAG_PERIODS, "early"
    )
    joined_df = counts_df.join(first_visits_df, visit_keys, "left")
    report_df = joined_df.groupBy(ACCOUNT).agg(
        *(
            F.sum(name).alias(name)
            for name in counts_df.drop(ACCOUNT, *visit_keys).columns
        ),
        F.expr("sum(if(early IS NULL, enriched_rows, 0)) AS item_model_rows"),
    )
    return report_df.withColumn("kept_share", F.expr("item_model_rows / raw_rows"))


def screen_covariates(
    lines_df: DataFrame, covariates: Sequence[str], target: str
) -> DataFrame:
    """Report each covariate's line and store coverage and its correlation with the target."""
    pairs_df = lines_df.select(
        STORE, F.posexplode(F.array(*covariates)).alias("pos", "x"), target
    )
    pairs_df = pairs_df.withColumn("y", F.when(F.isnotnull("x"), F.col(target)))
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    report_df = pairs_df.groupBy("pos").agg(
        F.get(array_literal(covariates, "string"), "pos").alias("covariate"),
        F.count("x").alias("covered_rows"),
        F.count_distinct(F.when(F.isnotnull("x"), F.col(STORE))).alias(
            "covered_stores"
        ),
        F.expr("count(x) / count(*) AS coverage"),
        F.expr(f"if({has_variance}, {pearson}, NULL) AS correlation"),
    )
    return fill_missing_groups(report_df.drop("pos"), "covariate", covariates)
