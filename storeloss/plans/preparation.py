"""Jobs that clean the raw line items and enrich them with public area metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.columns import ROW_ID, STORE, VISIT, ZIP
from storeloss.defaults import SEED
from storeloss.functions.postal import zip_to_int, zip_to_string
from storeloss.operators.audits import get_rejected_lines
from storeloss.operators.cleaning import clean_lines, nan_to_null
from storeloss.operators.enrichment import (
    build_area_metrics,
    enrich_lines,
    build_imputed_area_metrics,
    impute_metrics,
    income_by_zip,
)
from storeloss.operators.joins import join_lookup
from storeloss.operators.splits import mark_sample
from storeloss.plans.stages import Stages
from storeloss.sources.folders import resolve_output_dir
from storeloss.sources.storage import materialize, write_table


def parse_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw line item and derive its daily loss rates, using null where that fails."""
    return clean_lines(Stages(spark, data_dir).raw, keep_incomplete=True)


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, successfully parsed line items with daily loss in units and dollars."""
    return Stages(spark, data_dir).clean


def enrich_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add food access, unemployment and density to clean line items, dropping rows missing any."""
    stages = Stages(spark, data_dir)
    return enrich_lines(stages.clean, stages.figures)


def enrich_visits_with_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean line items with area metrics and city crime rate, which drops most rows."""
    stages = Stages(spark, data_dir)
    return enrich_lines(stages.clean, stages.figures, stages.table("city_crime"))


def enrich_visits_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all area metrics, including income and crime, to clean line items, keeping every row."""
    stages = Stages(spark, data_dir)
    return _with_all_sources(stages, stages.clean, ROW_ID)


def store_area_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all area metrics for every store in the directory, including unvisited stores."""
    stages = Stages(spark, data_dir)
    directory_df = nan_to_null(stages.directory).withColumn(ZIP, zip_to_int(ZIP))
    return _with_all_sources(stages, directory_df, STORE)


def impute_area_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing area metrics for visited ZIP codes with the medians of nearby ZIP codes."""
    stages = Stages(spark, data_dir)
    return impute_metrics(stages.clean, stages.figures).withColumn(
        ZIP, zip_to_string(ZIP)
    )


def enrich_visits_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean line items with imputed metrics so missing source data does not drop stores."""
    stages = Stages(spark, data_dir)
    zips_df = stages.raw.select(zip_to_int("postal_code").alias(ZIP))
    return enrich_lines(
        stages.clean, build_imputed_area_metrics(zips_df, stages.figures)
    )


def rejected_visit_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List raw line items dropped by cleaning or enrichment, with the first rejection reason.

    The full records are written to ``quarantine`` so they can be repaired.
    """
    stages = Stages(spark, data_dir)
    job_dir = resolve_output_dir(spark, output_dir, "rejected_visit_rows")
    rejected_df = write_table(
        get_rejected_lines(stages.raw, stages.figures), f"{job_dir}/quarantine"
    )
    return rejected_df.select(ROW_ID, "reason", STORE, "postal_code", VISIT)


def sample_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.1,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample a fraction of stores for trial runs, keeping all their rows so lags stay correct.

    The sampled raw line items are written to ``visit_items.parquet``. Returns every store with a
    ``sampled`` flag.
    """
    raw_df = Stages(spark, data_dir).raw
    counts_df = (
        raw_df.filter(F.isnotnull(STORE))
        .groupBy(STORE)
        .agg(F.count("*").alias("row_count"))
    )
    stores_df = mark_sample(materialize(counts_df), STORE, share, seed)

    sample_df = join_lookup(
        raw_df, stores_df.filter("sampled").select(STORE), [STORE], ROW_ID, "left_semi"
    )
    job_dir = resolve_output_dir(spark, output_dir, "sample_stores")
    write_table(sample_df.select(*raw_df.columns), f"{job_dir}/visit_items.parquet")
    return stores_df


def _with_all_sources(stages: Stages, rows: DataFrame, row_id: str) -> DataFrame:
    metrics_df = build_area_metrics(
        *stages.zip_sources, income_by_zip(stages.table("zip_income"))
    )
    city_crime_df = stages.table("city_crime")
    return enrich_lines(
        rows, metrics_df, city_crime_df, keep_incomplete=True, row_id=row_id
    )
