from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeloss.operators import splits
from storeloss.operators.ordering import split_groups, with_index
from tests.support import make_df, to_pandas, values


def test_row_on_split_date_is_assigned_to_test_set(spark):
    dates = [datetime(2017, 11, 30, 23, 59, 59), datetime(2017, 12, 1), None]
    df = splits.split_by_time(
        make_df(spark, row_id=[0, 1, 2], visit_date=dates), datetime(2017, 12, 1)
    )
    assert values(df, "split") == ["train", "test", None]


def test_apportion_uses_largest_remainder_and_breaks_ties_by_label():
    assert splits.apportion(20, {"a": 50, "b": 30, "c": 20}) == {
        "a": 10,
        "b": 6,
        "c": 4,
    }
    assert splits.apportion(2, {"b": 1, "a": 1, "Z": 1}) == {"Z": 1, "a": 1, "b": 0}
    assert splits.apportion(3, {"a": 7, "b": 2, "c": 3}) == {"a": 2, "b": 0, "c": 1}


def test_ceil_fraction_rounds_up_without_floating_point_error():
    assert [splits.ceil_fraction(total, 0.1) for total in (0, 1, 30, 31)] == [
        0,
        1,
        3,
        4,
    ]
    with pytest.raises(ValueError, match="share"):
        splits.ceil_fraction(10, 1.5)


def test_stratified_split_depends_on_seed_not_row_order(spark):
    df = spark.range(10_000).selectExpr(
        "id AS row_id",
        "CASE WHEN id < 5000 THEN 0 WHEN id < 9999 THEN 1 ELSE 2 END AS kind",
    )

    def collect_holdout(source_df, seed):
        return set(
            splits.held_out_rows(
                splits.split_stratified(source_df, "kind", seed=seed)
            ).collect()
        )

    holdout = collect_holdout(df, 1)
    assert np.bincount([row.kind for row in holdout]).tolist() == [1000, 1000]
    assert (
        collect_holdout(df.repartition(3).sortWithinPartitions(F.desc("row_id")), 1)
        == holdout
    )
    assert 300 < len(collect_holdout(df, 2) & holdout) < 500


@pytest.mark.parametrize(("share", "expected"), [(0, 0), (0.1, 301), (1, 3001)])
def test_mark_sample_selects_exact_row_count(spark, share, expected):
    stores = spark.range(3001).selectExpr("concat(id, ' ELM ST') AS address1")
    assert (
        splits.mark_sample(stores, "address1", share).where("sampled").count()
        == expected
    )


def test_folds_are_contiguous_with_skewed_keys(spark):
    dense_keys = [10**12 + step**3 for step in range(3000)]
    keys = sorted([-(2**63), -5, 0, *dense_keys, 2**63 - 1])
    df = make_df(spark, row_id=keys).repartition(5)
    assert values(splits.with_folds(df, 7, ["row_id"]), "fold") == [
        fold
        for fold, fold_keys in enumerate(np.array_split(keys, 7))
        for _ in fold_keys
    ]


def test_folds_use_code_point_order_and_exclude_small_and_null_segments(spark):
    names = ["b", "É", "a", "Z", "a ", "😀", "～"]
    df = make_df(spark, name=names * 2, kind=["big"] * 7 + ["small"] * 5 + [None] * 2)
    folds_df = splits.with_folds(df, 3, ["name", "kind"], "kind", min_fold_rows=2)
    assert values(folds_df, "fold", order="name") == [0, 0, 0, 1, 1, 2, 2]


def test_split_boundary_between_duplicate_keys_raises(spark):
    with pytest.raises(ValueError, match="share the key"):
        split_groups(
            make_df(spark, key=[4, 4]), F.lit(0), F.col("key"), lambda _: {0: [1, 1]}
        )


def test_row_index_is_consecutive_across_partitions(spark, configured):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 0, id) AS hot")
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_pdf = to_pandas(with_index(df, ["hot", F.desc("id")]))
    assert indexed_pdf.sort_values(["hot", "id"], ascending=[True, False])[
        "index"
    ].tolist() == list(range(5000))


def test_target_cannot_be_a_feature(spark):
    df = make_df(spark, row_id=[0], b=[1], a=[2], leak=[3], y=[4])
    assert splits.select_features_and_target(df, ["b", "a"], "y").columns == [
        "row_id",
        "a",
        "b",
        "y",
    ]
    with pytest.raises(ValueError, match="target"):
        splits.select_features_and_target(df, ["a", "y"], "y")
