from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from storeloss.session import run_concurrently
from storeloss.sources import folders, storage
from storeloss.sources.local import collect_bounded
from storeloss.sources.tables import SchemaError, enforce_schema
from tests.support import make_df


def test_enforce_schema_reports_missing_and_mistyped_columns(spark):
    with pytest.raises(
        SchemaError, match="unemployment: zip is string.*unemp_rate is absent"
    ):
        enforce_schema(make_df(spark, zip=["02134"]), "unemployment")


def test_enforce_schema_widens_numeric_types_and_keeps_extra_columns(spark):
    source_df = spark.range(1).selectExpr(
        "int(id) AS zip", "id AS unemp_rate", "'x' AS note"
    )
    assert enforce_schema(source_df, "unemployment").dtypes == [
        ("zip", "bigint"),
        ("unemp_rate", "double"),
        ("note", "string"),
    ]


def test_materialize_writes_under_checkpoint_root(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        folders.get_checkpoint_root(spark).removeprefix("file:") in file
        for file in files
    )


def test_scratch_scope_removes_only_scoped_dirs_created_inside_it(spark):
    outer_dir = folders.create_scratch_dir(spark)
    with folders.scratch_scope():
        scoped_dir = folders.create_scratch_dir(spark)
        unscoped_dir = folders.create_scratch_dir(spark, scoped=False)
        (thread_dir,) = run_concurrently(
            spark, [lambda: folders.create_scratch_dir(spark)]
        )
    remaining = [
        path
        for path in (outer_dir, scoped_dir, unscoped_dir, thread_dir)
        if folders.exists(spark, path)
    ]
    assert remaining == [outer_dir, unscoped_dir]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert folders.get_checkpoint_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_writes_do_not_overwrite_existing_data(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        storage.write_table(spark.range(1), str(tmp_path))
    storage.publish(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        storage.publish(spark.range(2), str(tmp_path), version=0)
    assert (tmp_path / "precious.txt").read_text() == "keep"
    assert storage.read_latest(spark, str(tmp_path)).count() == 1


def test_failed_publish_preserves_latest_version(spark, tmp_path):
    table_path = str(tmp_path)
    storage.publish(spark.range(1), table_path)
    with pytest.raises(Exception, match="broken"):
        storage.publish(
            spark.range(5).selectExpr("if(id = 4, raise_error('broken'), id) AS id"),
            table_path,
        )
    assert storage.read_latest(spark, table_path).count() == 1
    storage.publish(spark.range(3), table_path)
    assert (
        storage.list_versions(spark, table_path),
        storage.read_latest(spark, table_path).count(),
    ) == ([0, 1], 3)


def test_table_is_computed_only_when_missing(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    with pytest.raises(FileNotFoundError):
        storage.read_latest(spark, table_path)
    assert (
        storage.load_or_compute(spark, table_path, lambda: spark.range(2)).count() == 2
    )
    assert storage.load_or_compute(spark, table_path, pytest.fail).count() == 2

    # Simulate a corrupt table version.
    (tmp_path / "table/version=1").mkdir()
    (tmp_path / "table/version=1/part.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="(?i)footer"):
        storage.load_or_compute(spark, table_path, pytest.fail)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="at most 4 things"):
        collect_bounded(spark.range(5), 4, "things")
