"""Test query plans and skew handling with no broadcasts and a hot key on a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F

from storeloss.operators.history import top_n_per_key, with_previous_visits
from storeloss.operators.joins import join_lookup
from storeloss.operators.lags import lag_by_visit
from storeloss.plans import items, preparation
from storeloss.plans.catalog import get_all_jobs
from tests.support import assert_frames_equal, sql_reference

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_join_lookup_avoids_skew_from_hot_and_null_keys(spark, configured, how):
    facts_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(15_000).selectExpr("id AS key", "-id AS value")
    with configured(NO_BROADCAST):
        joined_df = join_lookup(facts_df, lookup_df, ["key"], "id", how)
        assert_frames_equal(joined_df, facts_df.join(lookup_df, "key", how), ["id"])
        assert largest_task_share(joined_df) < (0.15 if how == "left" else 0.3)


def test_small_lookup_is_broadcast_without_shuffling_fact_table(spark):
    joined_df = join_lookup(
        spark.range(100).withColumn("key", F.lit(1)),
        spark.range(5).toDF("key"),
        ["key"],
        "id",
    )
    assert "BroadcastExchange" in get_executed_plan(
        joined_df
    ) and "hashpartitioning" not in get_executed_plan(joined_df)


def test_lag_windows_avoid_skew_from_long_history(spark, configured):
    visits_df = spark.range(30_000).selectExpr(
        "'one chain' AS key",
        "TIMESTAMP_NTZ '2017-01-01' + id * INTERVAL 30 MINUTES AS visit_date",
        "id",
    )
    with configured(NO_BROADCAST):
        lagged_df = with_previous_visits(visits_df, ["key"], ["id"], 2)
        assert (
            lagged_df.filter("id_lag1 = id - 1 AND id_lag2 = id - 2").count() == 29_998
        )
        assert largest_task_share(lagged_df) < 0.2


def test_lag_join_avoids_skew_from_visit_with_many_line_items(spark, configured):
    line_items_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS row_id",
        "double(id % 3) AS loss",
        "if(id % 3 = 2, 0, id % 500) AS key",
        "TIMESTAMP_NTZ '2017-01-01' + id % 3 * INTERVAL 1 DAY AS visit_date",
    )
    with configured(NO_BROADCAST):
        lagged_df = lag_by_visit(line_items_df, ["key"], ["loss"])
        assert lagged_df.filter("loss_lag1 = loss - 1").count() == 40_000
        assert largest_task_share(lagged_df) < 0.15


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_n_per_key(
            spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], ["id"], 12, "n"
        )
    )
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*12, Partial", plan)


def test_enrichment_parses_each_date_once_without_shuffling_line_items(
    spark, supplied, configured
):
    with configured({"spark.sql.debug.maxToStringFields": "200"}):
        plan = get_executed_plan(preparation.enrich_visits(spark, supplied))
    line_items_plan = plan.split("BroadcastExchange")[0]
    assert "Exchange" not in line_items_plan
    assert line_items_plan.count("regexp_replace") == 5
    assert (
        "PushedFilters: [IsNotNull" in line_items_plan
        and "address3" not in line_items_plan
    )


def test_linear_models_score_in_jvm_without_shuffle(spark, awkward):
    plan = get_executed_plan(items.item_ridge_predictions(spark, awkward))
    assert not re.search("Python|Arrow|Exchange", plan)


@pytest.mark.parametrize(
    "name",
    [
        "forecast_input",
        "item_model_input",
        "lag_positional",
        "planned_item_features",
        "stream_store_state",
    ],
)
def test_job_matches_sql_reference_without_broadcast_or_ansi_mode(
    spark, awkward, configured, name
):
    with configured(NO_BROADCAST | {"spark.sql.ansi.enabled": "false"}):
        assert_frames_equal(
            get_all_jobs()[name](spark, awkward), sql_reference(awkward, name)
        )
