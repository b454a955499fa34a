import pytest

from storeloss.models import mllib, training
from storeloss.models.tasks import Task


@pytest.mark.parametrize(("block_rows", "partitions"), [(100, 3), (6, 12)])
def test_high_shuffle_partition_count_does_not_overpartition_segment(
    spark, configured, monkeypatch, block_rows, partitions
):
    monkeypatch.setattr(training, "_BLOCK_ROWS", block_rows)
    df = spark.range(300).selectExpr("id", "sin(id) AS x", "cos(id) AS y")
    with (
        configured({"spark.sql.shuffle.partitions": "200"}),
        Task("y", "x", ("x",), (), ("id",)).folded(df, None) as training_data,
    ):
        vectors_df = mllib._get_segment_vectors(training_data, 0)
        assert (vectors_df.rdd.getNumPartitions(), vectors_df.count()) == (
            partitions,
            300,
        )
