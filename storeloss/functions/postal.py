"""Convert ZIP codes between integer join keys and five-character display strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeloss.functions.literals import quoted

MAX_ZIP = 99_999


def zip_to_int(column: str) -> Column:
    """Parse the first five characters as an integer, or return null if any is not a digit."""
    prefix_sql = f"left({quoted(column)}, 5)"
    return F.expr(
        rf"if({prefix_sql} RLIKE r'\A\d+\z', try_cast({prefix_sql} AS int), NULL)"
    )


def zip_to_string(column: str) -> Column:
    """Left-pad a ZIP code with zeros to five characters. Longer codes are not truncated."""
    zip_sql = f"string({quoted(column)})"
    return F.expr(f"lpad({zip_sql}, greatest(length({zip_sql}), 5), '0')")
