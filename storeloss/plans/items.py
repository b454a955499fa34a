"""Jobs that predict daily unit loss per store and item."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.columns import (
    CATEGORY,
    CLUSTER,
    ITEM,
    PLAN_ID,
    ROW_ID,
    SITE_TYPE,
    STORE,
    VISIT,
)
from storeloss.defaults import SPLIT_DATE
from storeloss.models.boosting import Boosting
from storeloss.models.explaining import coefficient_table, top_features
from storeloss.models.forest import Forest
from storeloss.models.linear import Ridge
from storeloss.models.perceptron import Perceptron
from storeloss.models.segmented import SegmentModels
from storeloss.models.tasks import ITEM_LOSS
from storeloss.models.training import Learner
from storeloss.operators.evaluation import build_error_report
from storeloss.operators.flags import top_items_by_predicted_loss
from storeloss.operators.inputs import build_category_history, build_planned_features
from storeloss.operators.joins import join_lookup
from storeloss.operators.splits import held_out_rows, split_by_time, training_rows
from storeloss.plans.stages import Stages
from storeloss.session import run_concurrently
from storeloss.sources.folders import resolve_output_dir
from storeloss.sources.storage import materialize, write_table


def item_ridge_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    split_date: datetime = SPLIT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit an interpretable item ridge model per site type and return its coefficients.

    Saves the models and their scaling parameters to ``item_models``.
    """
    features_df, models = fit_site_type_ridge(Stages(spark, data_dir), split_date)
    models.save(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'item_ridge_coefficients')}/item_models",
    )
    return coefficient_table(models, training_rows(features_df))


def item_ridge_predictions(
    spark: SparkSession, data_dir: str, *, split_date: datetime = SPLIT_DATE
) -> DataFrame:
    """Score each held-out line with its site type's ridge model, keeping lines with no model."""
    features_df, models = fit_site_type_ridge(Stages(spark, data_dir), split_date)
    return _predict_held_out(features_df, models)


def item_error_report(
    spark: SparkSession, data_dir: str, *, split_date: datetime = SPLIT_DATE
) -> DataFrame:
    """Compare item ridge models with the naive baseline (last loss), per site type and overall."""
    return build_error_report(
        item_ridge_predictions(spark, data_dir, split_date=split_date), SITE_TYPE
    )


def planned_visit_top_items(
    spark: SparkSession,
    data_dir: str,
    *,
    items: int = 3,
    split_date: datetime = SPLIT_DATE,
) -> DataFrame:
    """Return the top items by predicted dollar loss for each planned visit, to brief the rep."""
    stages = Stages(spark, data_dir)
    history_df = build_category_history(stages.lines)
    (_, models), history_df = run_concurrently(
        spark,
        [
            lambda: fit_site_type_ridge(stages, split_date),
            lambda: materialize(history_df),
        ],
    )
    planned_df = build_planned_features(
        stages.table("planned_items"), history_df, stages.figures, stages.site_types
    )
    return top_items_by_predicted_loss(models.transform(planned_df), items).select(
        STORE, VISIT, "place", PLAN_ID, ITEM, CATEGORY, "predicted", "predicted_value"
    )


def predict_item_loss(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a neural network per store cluster on a random 80% of the lines, and score the other 20%.

    Saves ``store_clusters`` and ``item_models`` for use by ``score_planned_items``.
    """
    return _predict_by_cluster(spark, data_dir, Perceptron(), output_dir)


def predict_item_loss_forest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest per store cluster on 80% of the lines, and score the other 20%."""
    return _predict_by_cluster(spark, data_dir, Forest(), output_dir)


def predict_item_loss_boosted(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit boosted trees per store cluster on 80% of the lines, and score the other 20%."""
    return _predict_by_cluster(spark, data_dir, Boosting(), output_dir)


def forest_top_features(
    spark: SparkSession,
    data_dir: str,
    *,
    features: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top features by importance for each cluster's item-level random forest."""
    output_path = resolve_output_dir(spark, output_dir, "forest_top_features")
    _, models = _fit_by_cluster(
        Stages(spark, data_dir, keep_lines=True), Forest(), output_path
    )
    return top_features(spark, models, features)


def score_planned_items(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the daily unit loss of every planned line from saved clusters and models.

    ``model_dir`` is the output directory of an earlier training job. If omitted, the neural
    networks of ``predict_item_loss`` are trained and saved first. Writes all lines, including
    unscored ones, to ``predictions``.
    """
    stages = Stages(spark, data_dir, keep_lines=True)
    output_path = resolve_output_dir(spark, output_dir, "score_planned_items")
    history_df = build_category_history(stages.clean if model_dir else stages.lines)
    area_metrics_df = stages.figures
    tasks = [
        lambda: build_planned_features(
            stages.table("planned_items"), materialize(history_df), area_metrics_df
        )
    ]
    if model_dir is None:
        tasks.append(lambda: _fit_by_cluster(stages, Perceptron(), output_path))
    planned_df, *_ = run_concurrently(spark, tasks)
    clusters_df = spark.read.parquet(
        f"{model_dir or output_path}/store_clusters"
    ).select(STORE, CLUSTER)
    models = SegmentModels.load(spark, f"{model_dir or output_path}/item_models")

    planned_df = join_lookup(
        planned_df,
        clusters_df,
        [STORE],
        PLAN_ID,
        keys_from=stages.table("planned_items"),
    )
    scored_df = models.transform(planned_df).select(
        PLAN_ID,
        STORE,
        "scorable",
        CLUSTER,
        F.col(ITEM_LOSS.naive).alias("naive"),
        "predicted",
    )
    return write_table(scored_df, f"{output_path}/predictions")


def fit_site_type_ridge(
    stages: Stages, split_date: datetime
) -> tuple[DataFrame, SegmentModels]:
    """Split the item rows by time and fit a ridge model per site type on the training set.

    Returns the split rows and the fitted models.
    """
    features_df = materialize(
        split_by_time(stages.item_rows(stages.site_types), split_date)
    )
    return features_df, ITEM_LOSS.fit(training_rows(features_df), SITE_TYPE, Ridge())


def _predict_by_cluster(
    spark: SparkSession, data_dir: str, learner: Learner, output_dir: str | None
) -> DataFrame:
    output_path = resolve_output_dir(spark, output_dir, "predict_item_loss")
    features_df, models = _fit_by_cluster(
        Stages(spark, data_dir, keep_lines=True), learner, output_path
    )
    return _predict_held_out(features_df, models)


def _fit_by_cluster(
    stages: Stages, learner: Learner, output_path: str
) -> tuple[DataFrame, SegmentModels]:
    stores_df = stages.clusters().save(f"{output_path}/store_clusters").stores
    features_df = stages.item_rows_by_cluster(stores_df)
    models = ITEM_LOSS.fit(training_rows(features_df), CLUSTER, learner)
    models.save(stages.spark, f"{output_path}/item_models")
    return features_df, models


def _predict_held_out(rows: DataFrame, models: SegmentModels) -> DataFrame:
    scored_df = ITEM_LOSS.score(held_out_rows(rows), models)
    return scored_df.select(
        ROW_ID, STORE, models.segment, "actual", "naive", "predicted"
    )
