"""Test helpers for comparing results and running the jobs' reference SQL queries."""

from functools import cache

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from storeloss.plans import sql
from storeloss.sources.tables import SCHEMAS


def make_df(spark, **columns):
    """Create a DataFrame from lists of column values, mapping datetimes to ``timestamp_ntz``."""
    table = pa.table(columns)
    spark_types = {
        "int64": "bigint",
        "timestamp[us]": "timestamp_ntz",
        "list<item: double>": "array<double>",
    }
    schema = ", ".join(
        f"{field.name} {spark_types.get(str(field.type), field.type)}"
        for field in table.schema
    )
    return spark.createDataFrame(table, schema)


def to_pandas(df):
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def values(df, column, order="row_id"):
    """Collect the values of ``column`` into a list, sorted by the ``order`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order])]


def sql_reference(data_dir, name):
    """Return a job's reference SQL result, or an input table, as a pandas DataFrame."""
    return _run_duckdb_query(data_dir, name).copy()


def assert_frames_equal(actual, expected, keys=None, tolerance=1e-9):
    """Assert columns and rows match in any order. Sort ``keys`` default to non-float columns."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(expected)
    actual, expected = _normalize_dtypes(actual), _normalize_dtypes(
        expected[actual.columns]
    )
    keys = keys or [name for name in actual if actual[name].dtype.kind != "f"]
    actual, expected = (
        pdf.sort_values(keys, ignore_index=True) for pdf in (actual, expected)
    )
    for name in actual:
        assert actual[name].isna().tolist() == expected[name].isna().tolist(), name
        pd.testing.assert_series_equal(
            actual[name].dropna(),
            expected[name].dropna(),
            check_dtype=False,
            check_exact=False,
            rtol=tolerance,
            atol=tolerance,
        )


def _normalize_dtypes(pdf):
    """Cast pandas extension dtypes to object and timestamps to microsecond precision."""
    columns = {}
    for name, column in pdf.items():
        if column.dtype.kind == "M":
            column = column.astype("datetime64[us]")
        elif isinstance(column.dtype, pd.api.extensions.ExtensionDtype):
            column = column.astype(object).where(column.notna(), None)
        columns[name] = column
    return pd.DataFrame(columns)


@cache
def _run_duckdb_query(data_dir, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(
            f"FROM {name}" if name in SCHEMAS else sql.build_query(name)
        ).df()
