"""Parsing and arithmetic for timezone-naive timestamps.

These helpers use intervals between ``timestamp_ntz`` values. ``date_trunc``, ``timestamp_diff``
and ``unix_seconds`` are avoided because they convert through the session time zone, which shifts
visits near daylight saving time transitions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeloss.functions.literals import quoted

SECONDS_PER_DAY = 86_400

_YEAR_FIRST_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)?\z"
_MONTH_FIRST_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d{4})(?=(?: \d\d?:\d\d:\d\d)?\z)"


def parse_timestamp(column: str) -> Column:
    """Parse a string column to second precision, returning null for malformed or invalid dates.

    Accepts ``2017-10-01`` and ``10/1/2017`` (month first), each with an optional time of day.
    The first format also allows a ``T`` separator and fractional seconds, which are truncated.

    Both formats are normalized for a single cast, because a chain of ``try_to_timestamp`` calls
    raises and catches an exception for every format that does not match.
    """
    col_sql = quoted(column)
    # Slash-separated values that match neither format pass through unchanged and cast to null.
    normalized_sql = f"""CASE
        WHEN {col_sql} RLIKE r'{_YEAR_FIRST_PATTERN}'
            THEN if(octet_length({col_sql}) > 19, left({col_sql}, 19), {col_sql})
        WHEN contains(left({col_sql}, 3), '/')
            THEN regexp_replace({col_sql}, r'{_MONTH_FIRST_PATTERN}', '$3-$1-$2')
    END"""
    return F.expr(f"try_cast({normalized_sql} AS timestamp_ntz)")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def epoch_seconds(column: str) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00."""
    return F.expr(f"bigint({quoted(column)} - TIMESTAMP_NTZ '1970-01-01')")


def epoch_week(column: str) -> Column:
    """Return the index of the timestamp's seven-day period, counted from 1970-01-01."""
    return F.expr(f"floor(unix_date(date({quoted(column)})) / 7)")


def elapsed_days(start: str, end: str) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, floored, so minus one hour gives -1."""
    return F.expr(f"floor(bigint({quoted(end)} - {quoted(start)}) / {SECONDS_PER_DAY})")


def add_days(timestamp: Column, days: Column) -> Column:
    """Add fractional days to ``timestamp``, rounding the offset half up to whole seconds."""
    # Round first so that floating-point error cannot make an exact half second round down.
    seconds = F.floor(F.round(days * SECONDS_PER_DAY, 7) + 0.5)
    return timestamp + seconds * F.expr("INTERVAL 1 SECOND")
