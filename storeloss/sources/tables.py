"""Schemas and batch and streaming readers for the input tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.columns import RAW_LOSS_COLUMNS


def _columns_of_type(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


SCHEMAS: dict[str, dict[str, str]] = {
    "visit_items": {
        **_columns_of_type(
            "bigint", "row_id ship_list_pk list_header_id ship_id customer_id"
        ),
        **_columns_of_type("bigint", "dist_customer_id sales_rep_id sales_rep_id_2"),
        **_columns_of_type(
            "string", "address1 address2 address3 city state postal_code"
        ),
        **_columns_of_type("bigint", "item_id old_item_id item_upc old_item_upc"),
        **_columns_of_type(
            "string", "item_category visit_date prev_visit_date prev_item_move_date"
        ),
        **_columns_of_type("string", "creation_date last_edit_date"),
        "pog_version_timestamp": "timestamp_ntz",
        "duration": "bigint",
        **_columns_of_type("double", "qty_pog_limit unit_price"),
        **{
            loss + variant: "double"
            for variant in ("", "_out", "_ex_del")
            for loss in RAW_LOSS_COLUMNS
        },
        **_columns_of_type(
            "double", "qty_start_inventory qty_end_inventory qty_delivery qty_inv_out"
        ),
        **_columns_of_type("double", "qty_out qty_f qty_n qty_o qty_d qty_ex_del"),
    },
    "planned_items": {
        **_columns_of_type("bigint", "plan_id ship_id customer_id"),
        **_columns_of_type("string", "address1 postal_code"),
        "item_id": "bigint",
        **_columns_of_type("string", "item_category visit_date"),
        **_columns_of_type("double", "qty_pog_limit unit_price"),
    },
    "store_directory": {
        **_columns_of_type("string", "address1 city state zip_code site_type"),
        **_columns_of_type("double", "latitude longitude"),
    },
    "food_access": {
        "zip_code": "bigint",
        **_columns_of_type("double", "pop2010 lapop1_10 fd_ratio"),
    },
    "unemployment": {"zip": "bigint", "unemp_rate": "double"},
    "pop_density": {"zip_zcta": "bigint", "dens_sq_mile": "double"},
    "zip_income": {"zipcode": "bigint", "avg_income": "double"},
    "city_crime": {"state": "string", "city": "string", "crime_rate": "double"},
}

# Source types accepted for each declared type; they are cast on read.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"timestamp"},
    "string": set(),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the table's declared schema and cast compatible types to match."""
    expected_types = SCHEMAS[table_name]
    actual_types = dict(df.dtypes)
    mismatches = {
        name: expected
        for name, expected in expected_types.items()
        if actual_types.get(name) != expected
    }
    errors = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {expected}"
        for name, expected in mismatches.items()
        if actual_types.get(name) not in _COMPATIBLE_TYPES[expected]
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    casts = {name: F.col(name).cast(expected) for name, expected in mismatches.items()}
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``data_dir/TABLE_NAME.parquet``, a file or directory, and enforce its schema."""
    return enforce_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), table_name
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream, with its declared schema."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table_name].items()
    )
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that a single file also matches; a plain path must be a directory.
    escaped_dir = re.sub(r"([\[\]{}*?])", r"\\\1", data_dir)
    return reader.parquet(f"{escaped_dir}/{{{table_name}.parquet}}")
