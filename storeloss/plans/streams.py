"""Jobs that read a table's files as a stream.

Each job processes the available files and stops. When rerun with the same ``output_dir``, including
after a failure, it resumes from its checkpoint and processes the remaining files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storeloss.columns import PLAN_ID, SITE_TYPE, STORE, VISIT
from storeloss.defaults import SPLIT_DATE
from storeloss.operators.inputs import build_category_history
from storeloss.plans.items import fit_site_type_ridge
from storeloss.plans.stages import Stages
from storeloss.sources import folders
from storeloss.sources.storage import read_all_versions, written_whole
from storeloss.sources.tables import stream_table
from storeloss.streaming.scoring import PlannedLineScorer
from storeloss.streaming.store_state import StoreStateTable

_PREDICTION_SCHEMA = (
    f"{PLAN_ID} bigint, {STORE} string, {VISIT} timestamp_ntz, {SITE_TYPE} string, "
    "scorable boolean, predicted double"
)


def stream_store_state(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the losses of each store's last two visits in ``store_state`` for forecasting."""
    job_dir = folders.resolve_output_dir(spark, output_dir, "stream_store_state")
    state_table = StoreStateTable(f"{job_dir}/store_state")
    lines_df = stream_table(spark, data_dir, "visit_items", files_per_batch)
    state_table.maintain(
        lines_df, f"{job_dir}/store_state_checkpoint"
    ).awaitTermination()
    return state_table.read(spark)


def stream_score_planned(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    split_date: datetime = SPLIT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Score planned line items with saved linear models and append them to ``predictions``.

    The first run fits the models of ``item_ridge_coefficients`` and saves them in ``scorer``.
    """
    job_dir = folders.resolve_output_dir(spark, output_dir, "stream_score_planned")
    if not folders.exists(spark, f"{job_dir}/scorer"):
        stages = Stages(spark, data_dir)
        _, models = fit_site_type_ridge(stages, split_date)
        history_df = build_category_history(stages.lines)
        with written_whole(spark, f"{job_dir}/scorer") as staging_dir:
            PlannedLineScorer(
                history_df, stages.figures, stages.site_types, models
            ).save(spark, staging_dir)

    scorer = PlannedLineScorer.load(spark, f"{job_dir}/scorer")
    planned_df = stream_table(spark, data_dir, "planned_items", files_per_batch)
    table_path = f"{job_dir}/predictions"
    scorer.score_stream(
        planned_df, table_path, f"{job_dir}/predictions_checkpoint"
    ).awaitTermination()
    return read_all_versions(spark, table_path, _PREDICTION_SCHEMA)
