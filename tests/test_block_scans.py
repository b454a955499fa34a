import numpy as np
import pytest
from pyspark import TaskContext

from storeloss.models import training
from storeloss.models.tasks import Task


@pytest.mark.parametrize(("block_rows", "shares"), [(100, [20] * 2), (25, [40] * 4)])
def test_scans_balance_all_blocks_across_few_partitions(
    spark, monkeypatch, block_rows, shares
):
    def count_blocks_and_rows(segment, block):
        yield TaskContext.get().partitionId(), np.array([1, len(block)])

    monkeypatch.setattr(training, "task_slots", lambda spark: 2)
    monkeypatch.setattr(training, "_BLOCK_ROWS", block_rows)
    df = spark.range(4000).selectExpr("id", "sin(id) AS x", "cos(id) AS y")
    with Task("y", "x", ("x",), (), ("id",)).folded(df, None) as data:
        block_counts, row_counts = np.transpose(
            list(data.map_blocks({0}, count_blocks_and_rows).values())
        )
    assert (block_counts.tolist(), row_counts.sum()) == (shares, 4000)


def test_rows_are_shuffled_into_blocks_before_one_hot_encoding(spark):
    df = spark.range(600).selectExpr(
        "id", "sin(id) AS x", "double(id) AS y", "string(id % 7) k"
    )
    with Task("y", "x", ("x",), ("k",), ("id",)).folded(df, None) as data:
        plan = data._packed_blocks()._jdf.queryExecution().executedPlan().toString()
        blocks = data.map_blocks({0}, lambda _, block: [("blocks", [block])])["blocks"]
        encoded = training.Block.of(data.rows.orderBy("target").toArrow(), np.float32)
    assert (
        plan.count("Exchange") == 2 and "features" not in plan.rpartition("Exchange")[2]
    )
    assert sorted(np.concatenate([block.target for block in blocks])) == list(
        range(600)
    )
    for block in blocks:
        expected = encoded[block.target.astype(int)]
        assert (block.features == expected.features).all() and (
            block.fold == expected.fold
        ).all()
