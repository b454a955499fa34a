"""Jobs that build, split, scale and encode model features."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.columns import (
    ACCOUNT_SHARES,
    CATEGORY,
    CLUSTER,
    FORECAST_NUMERIC_FEATURES,
    ITEM_CATEGORICAL_FEATURES,
    ITEM_NUMERIC_FEATURES,
    ROW_ID,
    SITE_TYPE,
    STORE,
    TIME_FEATURES,
    UNIT_RATE,
    VALUE_RATE,
    VISIT,
)
from storeloss.defaults import SEED, SPLIT_DATE
from storeloss.operators import splits
from storeloss.operators.history import with_visit_number
from storeloss.operators.indicators import OneHotEncoder
from storeloss.operators.inputs import build_category_history, build_planned_features
from storeloss.operators.moments import column_distances
from storeloss.operators.scaling import FeatureScaler
from storeloss.operators.stores import VISIT_MEASURES
from storeloss.plans.stages import Stages
from storeloss.session import run_concurrently
from storeloss.sources.folders import resolve_output_dir
from storeloss.sources.storage import load_or_compute, materialize, write_table

_ITEM_FEATURES = (*ITEM_NUMERIC_FEATURES, *ITEM_CATEGORICAL_FEATURES)


def item_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item model dataset: enriched lines with two category-level lags."""
    return Stages(spark, data_dir).item_rows()


def planned_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item model features for each line of the planned visits."""
    stages = Stages(spark, data_dir)
    history_df = materialize(build_category_history(stages.clean))
    return build_planned_features(
        stages.table("planned_items"), history_df, stages.figures
    )


def visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the enriched lines of each visit, and number every store's visits by date."""
    visits_df = Stages(spark, data_dir, keep_visits=True).visits.filter(
        "line_count > 0"
    )
    numbered_df = with_visit_number(visits_df, [STORE])
    return numbered_df.select(
        STORE, VISIT, "visit_number", "visits", "line_count", *VISIT_MEASURES
    )


def forecast_input(
    spark: SparkSession,
    data_dir: str,
    *,
    split_date: datetime = SPLIT_DATE,
    reuse: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the visit-level forecast dataset: mean loss, two store lags, cadence and split.

    Writes the dataset to ``forecast_input``, including each visit's account shares. With
    ``reuse``, an existing table at that path is loaded as is.
    """
    stages = Stages(spark, data_dir, keep_visits=True, account_shares=True)
    output_path = resolve_output_dir(spark, output_dir, "forecast_input")
    return stages.saved_forecast_input(output_path, split_date, reuse).drop(
        ACCOUNT_SHARES
    )


def standardize_features(
    spark: SparkSession, data_dir: str, *, split_date: datetime = SPLIT_DATE
) -> DataFrame:
    """Z-score the numeric forecast features of all visits using training set statistics."""
    features_df = forecast_input(spark, data_dir, split_date=split_date)
    return FeatureScaler.fit(
        splits.training_rows(features_df), FORECAST_NUMERIC_FEATURES
    ).transform(features_df)


def scale_time_features(
    spark: SparkSession, data_dir: str, *, split_date: datetime = SPLIT_DATE
) -> DataFrame:
    """Scale the five time features by a shared training set range, so equal dates stay equal."""
    lines_df = splits.split_by_time(Stages(spark, data_dir).clean, split_date)
    lines_df = materialize(lines_df.select(ROW_ID, "split", *TIME_FEATURES))
    scaler = FeatureScaler.fit(
        splits.training_rows(lines_df), time_features=TIME_FEATURES
    )
    return scaler.transform(lines_df)


def encode_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    split_date: datetime = SPLIT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """One-hot encode category and account using the levels seen in the training period.

    Writes ``levels``, so that new data is encoded with the same schema, and ``encoded_lines`` with
    one 0/1 column per level. Returns each line's active indicator for both input columns.
    """
    lines_df = Stages(spark, data_dir).lines
    train_df = splits.training_rows(splits.split_by_time(lines_df, split_date))
    encoder = OneHotEncoder.fit(train_df, ITEM_CATEGORICAL_FEATURES)

    output_path = resolve_output_dir(spark, output_dir, "encode_indicators")
    run_concurrently(
        spark,
        [
            partial(encoder.save, spark, f"{output_path}/levels"),
            partial(
                write_table, encoder.transform(lines_df), f"{output_path}/encoded_lines"
            ),
        ],
    )
    return encoder.describe(lines_df, ROW_ID)


def split_stratified(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = 0.2,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Randomly split the item model dataset, with exact stratification by site type.

    Writes the features and target to ``train`` and ``test``. Returns each row's split assignment.
    """
    stages = Stages(spark, data_dir)
    features_df = stages.item_rows(stages.site_types)
    features_df = materialize(
        features_df.withColumn("stratum", F.coalesce(SITE_TYPE, F.lit("unknown")))
    )
    features_df = splits.split_stratified(features_df, "stratum", test_share, seed)

    output_path = resolve_output_dir(spark, output_dir, "split_stratified")

    def write_split(split_name: str) -> None:
        split_df = features_df.filter(F.col("split") == split_name)
        split_df = splits.select_features_and_target(
            split_df, _ITEM_FEATURES, UNIT_RATE, [ROW_ID, "stratum"]
        )
        write_table(split_df, f"{output_path}/{split_name}")

    run_concurrently(
        spark, [partial(write_split, split_name) for split_name in ("train", "test")]
    )
    return features_df.select(
        ROW_ID, "stratum", CATEGORY, VISIT, "stratum_test_rows", "split"
    )


def split_dataset(spark: SparkSession, data_dir: str, *, seed: int = SEED) -> DataFrame:
    """Label each item row with its store's cluster and a train/test split stratified by cluster.

    Returns only the row ID, these labels, the features and the target, for use by external models.
    """
    stages = Stages(spark, data_dir, keep_lines=True)
    features_df = stages.item_rows_by_cluster(stages.clusters().stores, seed)
    return splits.select_features_and_target(
        features_df, _ITEM_FEATURES, UNIT_RATE, [ROW_ID, CLUSTER, "split"]
    )


def feature_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between numeric item features to identify redundant ones."""
    features_df = materialize(
        item_model_input(spark, data_dir).select(*ITEM_NUMERIC_FEATURES)
    )
    return column_distances(features_df, ITEM_NUMERIC_FEATURES)
