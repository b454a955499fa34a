import numpy as np
import pytest
from pyspark.sql import functions as F

from storeloss.models.features import FeatureSpace
from storeloss.operators.indicators import OneHotEncoder
from storeloss.operators.moments import Moments
from storeloss.operators.scaling import FeatureScaler, SharedRange, Standardizer
from storeloss.plans import features
from tests.support import make_df, to_pandas, values


def test_z_scores_use_training_set_population_stddev(spark):
    df = make_df(
        spark, row_id=[0, 1, 2, 3], x=[1.0, 2.0, 3.0, 99.0], flat=[0.1, 0.1, 0.1, 7.0]
    )
    scaled_df = Standardizer.fit(df.where("row_id < 3"), ["x", "flat"]).transform(df)
    assert values(scaled_df, "x") == pytest.approx([-1.224745, 0, 1.224745, 118.800253])
    assert values(scaled_df, "flat") == [0, 0, 0, 0]


def test_min_max_scaling_shares_range_across_columns(spark):
    df = make_df(spark, row_id=[0, 1, 2], a=[0, 50, 7], b=[50, 100, 7])

    def fit_and_scale(train_filter):
        scaled_df = SharedRange.fit(df.where(train_filter), ["a", "b"]).transform(df)
        return values(scaled_df, "a"), values(scaled_df, "b")

    assert fit_and_scale("row_id < 2") == ([0, 0.5, 0.07], [0.5, 1, 0.07])
    assert fit_and_scale("row_id = 0") == ([0, 1, 0.14], [1, 2, 0.14])
    assert fit_and_scale("row_id = 2") == ([0] * 3, [0] * 3)
    assert fit_and_scale("false") == ([None] * 3, [None] * 3)


def test_scaling_steps_are_optional(spark):
    df = make_df(spark, x=[1.0, 3.0], time=[10, 20])
    assert FeatureScaler.fit(df).transform(df) is df
    assert FeatureScaler.fit(df, ["x"], ["time"]).transform(df).collect() == [
        (-1, 0),
        (1, 1),
    ]


def test_unseen_and_null_categories_encode_as_all_zeros(spark):
    encoder = OneHotEncoder.fit(make_df(spark, kind=["b", "a", None, "b"]), ["kind"])
    encoded_df = encoder.transform(make_df(spark, kind=["b", "c", None, "a"]))
    assert encoded_df.columns == ["kind", "kind_a", "kind_b"]
    assert encoded_df.collect() == [("b", 0, 1), ("c", 0, 0), (None, 0, 0), ("a", 1, 0)]


def test_vector_and_weighted_sum_agree_on_numeric_categorical_and_map_features(spark):
    df = make_df(spark, x=[1.0, 3.0], kind=["a", "b"]).withColumn(
        "mix", F.expr("map(kind, 0.75D, 'c', 0.25D)")
    )
    space = FeatureSpace.from_json(
        FeatureSpace.fit(df, ["x"], ["kind", "mix"]).to_json()
    )
    assert space.names == ["x", "kind_a", "kind_b", "mix_a", "mix_b", "mix_c"]
    df = df.withColumn("weights", F.lit([1, 10, 20, 100, 200, 400]))
    assert df.select(space.vector(), space.weighted_sum("weights")).collect() == [
        ([-1, 1, 0, 0.75, 0, 0.25], 184),
        ([1, 0, 1, 0, 0.75, 0.25], 271),
    ]


def test_moments_aggregated_by_category_match_dense_vector_moments(spark):
    df = spark.range(60).selectExpr(
        "id % 2 AS part",
        "sin(id) AS x",
        "cos(id) AS y",
        "nullif(string(id % 5), '4') AS kind",
        "map('p', id / 60, 'q', 1 - id / 60) AS mix",
    )
    space = FeatureSpace.fit(df.where("kind != '3'"), ["x"], ["kind", "mix"])
    vectors = to_pandas(
        df.select("part", F.array_append(space.vector(), F.col("y")).alias("v"))
    )
    actual = space.moments(df, "y", ["part"])
    for part, group in vectors.groupby("part"):
        expected = Moments.of(np.stack(group.v))
        np.testing.assert_allclose(actual[part,].mean, expected.mean, atol=1e-12)
        np.testing.assert_allclose(actual[part,].scatter, expected.scatter, atol=1e-12)


def test_encode_indicators_saves_encoder_and_writes_one_hot_columns(
    spark, awkward, tmp_path
):
    result = to_pandas(
        features.encode_indicators(spark, awkward, output_dir=str(tmp_path))
    )
    categories, customers = OneHotEncoder.load(spark, f"{tmp_path}/levels").levels
    assert categories.values == (
        "A.B `C` & 'D'",
        "DÉCOR",
        "MAPS/GUIDES",
        "TOYS",
        "Toys",
        "X",
    )
    assert customers.values == ("1", "10", "8", "9")

    wide = to_pandas(spark.read.parquet(f"{tmp_path}/encoded_lines"))
    wide = wide.rename(columns={"item_category_Toys#2": "item_category_Toys"})
    melted = wide.melt(
        ["row_id", "item_category", "customer_id"], categories.names + customers.names
    )
    nonzero = melted[melted.value != 0]
    expected = result.dropna(subset="indicator")
    assert set(nonzero.value) == {1}
    assert set(zip(nonzero.row_id, nonzero.variable)) == set(
        zip(expected.row_id, expected.indicator)
    )
