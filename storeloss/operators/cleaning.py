"""Clean raw count lines into typed lines with daily loss rates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.columns import (
    DATE_COLUMNS,
    GAP_DAYS,
    ID_COLUMNS,
    RATE_SOURCE_COLUMNS,
    REDUNDANT_COLUMNS,
    TIME_FEATURES,
    VISIT,
    ZIP,
)
from storeloss.functions.dates import elapsed_days, epoch_seconds, parse_timestamp
from storeloss.functions.literals import pushdown_barrier, quoted
from storeloss.functions.numbers import all_present, finite_or_null, per_day
from storeloss.functions.postal import zip_to_int

# Date column -> reference column. Each is parsed only on the few lines where the raw strings differ.
_NEAR_DUPLICATE_DATE_COLUMNS = {
    "prev_item_move_date": "prev_visit_date",
    "last_edit_date": "creation_date",
}


def clean_lines(raw_df: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Parse the raw lines and add ``zip_code``, ``gap_days``, both loss rates and epoch seconds.

    A line is dropped if it has a missing value, has an unparseable date or postal code, or follows
    the previous visit by less than a day. Duplicates and negative gaps are retained. With
    ``keep_incomplete``, no lines are dropped and values that cannot be derived are null.
    """
    lines_df = drop_columns(raw_df, REDUNDANT_COLUMNS)
    lines_df = nan_to_null(lines_df) if keep_incomplete else drop_incomplete(lines_df)
    lines_df = _parse_dates_and_zip(
        lines_df, keep=lines_df.drop(*DATE_COLUMNS, "postal_code").columns
    )
    lines_df = lines_df.withColumn(GAP_DAYS, elapsed_days("prev_visit_date", VISIT))
    if not keep_incomplete:
        lines_df = drop_incomplete(lines_df, [*DATE_COLUMNS, ZIP]).filter(
            f"{GAP_DAYS} != 0"
        )
    rate_exprs = {
        rate: per_day(F.col(source), F.col(GAP_DAYS))
        for rate, source in RATE_SOURCE_COLUMNS.items()
    }
    epoch_exprs = {
        name: epoch_seconds(date_col)
        for name, date_col in zip(TIME_FEATURES, DATE_COLUMNS)
    }
    return cast_identifiers(lines_df).withColumns(rate_exprs | epoch_exprs)


def with_rejection_reason(raw_df: DataFrame) -> DataFrame:
    """Add the ``reason`` that :func:`clean_lines` rejects each raw line, or null for valid lines.

    Also parses the dates, retains their raw strings as ``DATE_text`` and adds an integer ``zip_code``.
    """
    lines_df = raw_df.select(
        "*",
        pushdown_barrier({"complete": all_present(raw_df.drop(*REDUNDANT_COLUMNS))}),
    )
    raw_date_exprs = (
        F.expr(f"{date_col} AS {date_col}_text") for date_col in DATE_COLUMNS
    )
    lines_df = _parse_dates_and_zip(
        lines_df, keep=[*lines_df.drop(*DATE_COLUMNS).columns, *raw_date_exprs]
    )
    reason = (
        F.when(~F.col("complete"), "missing_value")
        .when(~all_present(lines_df, DATE_COLUMNS), "bad_date")
        .when(F.isnull(ZIP), "bad_postal_code")
        .when(elapsed_days("prev_visit_date", VISIT) == 0, "zero_gap")
    )
    return lines_df.select("*", pushdown_barrier({"reason": reason})).drop("complete")


def parse_planned_lines(planned_df: DataFrame) -> DataFrame:
    """Parse planned visit lines with the same rules as counted lines, without dropping any."""
    parse_exprs = {VISIT: parse_timestamp(VISIT), ZIP: zip_to_int("postal_code")}
    return (
        cast_identifiers(nan_to_null(planned_df))
        .withColumns(parse_exprs)
        .drop("postal_code")
    )


def cast_identifiers(df: DataFrame, columns: Iterable[str] = ID_COLUMNS) -> DataFrame:
    """Cast the identifier columns present in ``df`` to strings."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {c: F.expr(f"string({quoted(c)})") for c in columns if c in existing_cols}
    )


def drop_columns(
    df: DataFrame, columns: Iterable[str], strict: bool = True
) -> DataFrame:
    """Drop columns, raising ``ValueError`` if any are missing and ``strict`` is set."""
    columns = list(columns)
    missing_cols = sorted(set(columns) - set(df.columns))
    if strict and missing_cols:
        raise ValueError(f"Cannot drop absent columns: {', '.join(missing_cols)}.")
    return df.drop(*columns)


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in ``subset`` (all columns by default)."""
    return df.filter(all_present(df, subset))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: finite_or_null(name) for name in float_cols})


def _parse_dates_and_zip(raw_df: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """Select the ``keep`` columns along with the five parsed dates and the parsed zip code."""
    parse_exprs = {date_col: parse_timestamp(date_col) for date_col in DATE_COLUMNS} | {
        ZIP: zip_to_int("postal_code")
    }
    resolved_dates = {}
    for date_col, reference_col in _NEAR_DUPLICATE_DATE_COLUMNS.items():
        parse_exprs[f"_own_{date_col}"] = differs = F.expr(
            f"NOT {date_col} <=> {reference_col}"
        )
        parse_exprs[date_col] = F.when(differs, parse_exprs[date_col])
        resolved_dates[date_col] = F.expr(
            f"if(_own_{date_col}, {date_col}, {reference_col})"
        )
    parsed_df = raw_df.select(*keep, pushdown_barrier(parse_exprs))
    return parsed_df.withColumns(resolved_dates).drop(
        *(f"_own_{date_col}" for date_col in resolved_dates)
    )
