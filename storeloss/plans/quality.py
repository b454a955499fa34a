"""Jobs that report on the data quality of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from storeloss.columns import (
    AREA_FEATURES,
    CATEGORY,
    GAP_DAYS,
    ITEM,
    RATE_COLUMNS,
    STORE,
    VALUE_RATE,
    VISIT,
    ZIP,
)
from storeloss.operators import audits, sketches
from storeloss.plans import preparation
from storeloss.plans.stages import Stages

# Join keys per lookup table: (lookup columns, matching columns of the clean line items).
_LOOKUP_KEYS = {
    "food_access": (["zip_code"], [ZIP]),
    "unemployment": (["zip"], [ZIP]),
    "pop_density": (["zip_zcta"], [ZIP]),
    "zip_income": (["zipcode"], [ZIP]),
    "city_crime": (["state", "city"], ["state", "city"]),
    "store_directory": ([STORE], [STORE]),
}


def visit_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns to find those that cause dropped rows, are constant or are skewed."""
    return audits.profile_columns(Stages(spark, data_dir).raw)


def redundant_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check on every raw line item that the columns dropped by cleaning are redundant."""
    return audits.audit_assumptions(
        Stages(spark, data_dir).raw, audits.redundancy_assumptions()
    )


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each lookup table's schema and join keys, and count matching clean line items."""
    stages = Stages(spark, data_dir)
    lookups = {
        name: audits.Lookup(stages.table(name), *keys)
        for name, keys in _LOOKUP_KEYS.items()
    }
    return audits.audit_lookup_keys(stages.clean, lookups)


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that are shared by multiple outlets or conflict with the store directory."""
    stages = Stages(spark, data_dir)
    return audits.audit_store_keys(stages.clean, stages.directory)


def row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line items retained per account at each step of the item model pipeline."""
    stages = Stages(spark, data_dir)
    return audits.count_attrition(
        stages.raw, stages.figures, stages.table("city_crime")
    )


def covariate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area metric's correlation with loss and the fraction of line items it covers."""
    lines_df = preparation.enrich_visits_all_sources(spark, data_dir)
    return audits.screen_covariates(
        lines_df, [*AREA_FEATURES, "avg_income", "crime_rate"], VALUE_RATE
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stores, ZIPs, visits and store items per category, to choose a lag grain."""
    keys = {
        "stores": [STORE],
        "zips": [ZIP],
        "visits": [STORE, VISIT],
        "store_items": [STORE, ITEM],
    }
    return sketches.estimate_distinct(
        Stages(spark, data_dir).clean, CATEGORY, "category", keys
    )


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loss rate and visit gap percentiles per category, to choose flag thresholds."""
    lines_df = Stages(spark, data_dir).clean
    return sketches.estimate_percentiles(
        lines_df, CATEGORY, [*RATE_COLUMNS, GAP_DAYS], [1, 25, 50, 75, 95, 99]
    )
