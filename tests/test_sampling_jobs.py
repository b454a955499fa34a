import pandas as pd
from pyspark.sql import functions as F

from storeloss.operators.sketches import estimate_distinct
from storeloss.plans import preparation, quality
from tests.support import assert_frames_equal, sql_reference, to_pandas


def test_sample_stores_writes_all_rows_for_ten_percent_of_stores(
    spark, data_dir, tmp_path
):
    stores = to_pandas(
        preparation.sample_stores(spark, data_dir, output_dir=str(tmp_path))
    )
    counts = (
        sql_reference(data_dir, "visit_items")
        .groupby("address1")
        .size()
        .rename("row_count")
    )
    assert_frames_equal(stores.drop(columns="sampled"), counts.reset_index())
    assert stores.sampled.sum() == -(-len(counts) // 10)

    raw_df, written_df = (
        spark.read.parquet(f"{d}/visit_items.parquet") for d in (data_dir, tmp_path)
    )
    assert written_df.schema == raw_df.schema
    assert_frames_equal(
        written_df,
        raw_df.where(F.col("address1").isin(*stores.address1[stores.sampled])),
        ["row_id"],
    )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    line_items = sql_reference(data_dir, "clean_visits")
    rollup_levels = pd.concat(
        [
            line_items.assign(level="category"),
            line_items.assign(level="all", item_category="all"),
        ]
    )
    result = to_pandas(quality.approx_distinct_counts(spark, data_dir)).set_index(
        ["level", "item_category"]
    )
    keys_by_metric = {
        "stores": ["address1"],
        "zips": ["zip_code"],
        "visits": ["address1", "visit_date"],
        "store_items": ["address1", "item_id"],
    }
    groups = rollup_levels.groupby(["level", "item_category"])
    assert result.row_count.to_dict() == groups.size().to_dict()
    for group_key, group in groups:
        for metric, key_cols in keys_by_metric.items():
            exact_count = len(group.drop_duplicates(key_cols))
            assert abs(result[metric][group_key] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_large_distinct_estimates_are_invariant_to_duplicates_and_partitioning(spark):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "string(id % 2) AS kind", "id"
    )
    duplicated_df = df.union(df.where("id % 3 = 0")).repartition(7)
    baseline, actual = (
        to_pandas(estimate_distinct(input_df, "kind", "kind", {"ids": ["id"]}))
        for input_df in (df, duplicated_df)
    )
    assert_frames_equal(
        baseline.drop(columns="row_count"),
        actual.drop(columns="row_count"),
        tolerance=0,
    )
    assert (baseline.ids / baseline.row_count).between(0.95, 1.05).all()


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    line_items = sql_reference(data_dir, "clean_visits")
    result = to_pandas(quality.approx_loss_quantiles(spark, data_dir)).sort_values(
        "percentile"
    )
    assert len(result) == line_items.item_category.nunique() * 3 * 6
    for (category, measure), quantiles in result.groupby(["item_category", "measure"]):
        observed = line_items[measure][line_items.item_category == category]
        assert (
            quantiles.value.is_monotonic_increasing
            and quantiles.value.isin(observed).all()
        )
        for _, row in quantiles.iterrows():
            assert row.row_count == len(observed)
            assert (observed < row.value).sum() <= (row.percentile / 100 + 0.002) * len(
                observed
            ) + 1
            assert (observed <= row.value).sum() >= (
                row.percentile / 100 - 0.002
            ) * len(observed) - 1
