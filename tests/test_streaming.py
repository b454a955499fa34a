import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storeloss.models.tasks import Task
from storeloss.plans import streams
from storeloss.sources.storage import publish, materialize, version_path, list_versions
from storeloss.sources.tables import stream_table
from storeloss.streaming import scoring, sink
from storeloss.streaming.store_state import StoreStateTable
from tests import brute_force
from tests.support import assert_frames_equal, sql_reference


class FileArrivalSimulator:
    """Copy a dataset and write one table's rows file by file to simulate a streaming source."""

    def __init__(self, source_dir, target_dir, table):
        filename = f"{table}.parquet"
        shutil.copytree(source_dir, target_dir, ignore=shutil.ignore_patterns(filename))
        self.data_dir = str(target_dir)
        self.inbox = target_dir / filename
        self.inbox.mkdir()
        self.rows = pq.read_table(f"{source_dir}/{filename}")

    def deliver(self, num_rows=None):
        pq.write_table(self.rows[:num_rows], self.inbox / f"{len(self.rows)}.parquet")
        self.rows = self.rows[num_rows or len(self.rows) :]


def inject_publish_failure(monkeypatch, batch_id, after_writing):
    def publish_or_fail(df, table, version):
        if after_writing or version != batch_id:
            publish(df, table, version)
        if version == batch_id:
            raise OSError("made-up outage")

    monkeypatch.setattr(sink, "publish", publish_or_fail)


@pytest.mark.parametrize("after_writing", [False, True])
def test_store_state_handles_late_data_and_recovers_from_failure(
    spark, awkward, tmp_path, monkeypatch, after_writing
):
    simulator = FileArrivalSimulator(awkward, tmp_path / "in", "visit_items")

    def run_stream():
        return streams.stream_store_state(
            spark, simulator.data_dir, files_per_batch=1, output_dir=f"{tmp_path}/out"
        )

    simulator.deliver(600)
    simulator.deliver(600)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_publish_failure(patch, 1, after_writing)
        run_stream()
    simulator.deliver()
    assert_frames_equal(run_stream(), sql_reference(awkward, "stream_store_state"))


def test_batch_writes_only_changed_stores_until_compaction(spark, awkward, tmp_path):
    simulator = FileArrivalSimulator(awkward, tmp_path / "in", "visit_items")
    table = StoreStateTable(f"{tmp_path}/state", compact_every=3)
    for num_rows in (1500, 2, 200, 1, None):
        simulator.deliver(num_rows)
        stream_df = stream_table(spark, simulator.data_dir, "visit_items")
        table.maintain(stream_df, f"{tmp_path}/checkpoint").awaitTermination()

    row_counts = [
        spark.read.parquet(version_path(table.path, v)).count()
        for v in list_versions(spark, table.path)
    ]
    assert row_counts[1] <= 2 and row_counts[3] >= row_counts[0] > 30
    assert_frames_equal(table.read(spark), sql_reference(awkward, "stream_store_state"))
    with pytest.raises(ValueError, match="another checkpoint"):
        table.maintain(stream_df, f"{tmp_path}/other_checkpoint")


def test_scoring_resumes_from_saved_models_without_duplicates(
    spark, awkward, tmp_path, monkeypatch
):
    simulator = FileArrivalSimulator(awkward, tmp_path / "in", "planned_items")

    def run_stream():
        return streams.stream_score_planned(
            spark, simulator.data_dir, output_dir=f"{tmp_path}/out"
        )

    simulator.deliver(100)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_publish_failure(patch, 0, after_writing=True)
        run_stream()
    simulator.deliver()
    monkeypatch.delattr(Task, "fit")
    result = run_stream()

    planned = brute_force.with_site_type(awkward, "planned_item_features")
    expected = planned.assign(predicted=brute_force.ItemRidge(awkward).predict(planned))
    assert_frames_equal(result, expected[result.columns])
    assert spark.read.parquet(f"{tmp_path}/out/predictions").count() == len(planned)


def test_history_lookup_uses_predicate_pushdown_for_few_stores_and_join_for_many(spark):
    visits = spark.range(3000).selectExpr(
        "string(id % 1000) AS address1", "id AS visit_date"
    )
    scorer = scoring.PlannedLineScorer(materialize(visits), None, None, None)
    filtered_df, joined_df = (
        scorer.history_of(spark.range(num_stores).selectExpr("string(id) AS address1"))
        for num_stores in (3, 600)
    )
    assert (filtered_df.count(), joined_df.count()) == (9, 1800)
    assert (
        "PushedFilters: [In(address1"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
