"""Expression helpers for quoting identifiers and for embedding and looking up literal values."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """Format a number as a SQL double expression with full precision."""
    return f"double('{float(value)!r}')"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array that Catalyst constant-folds to one literal, regardless of size or nesting."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def index_in(values: Sequence[str | int], column: Column) -> Column:
    """Return the zero-based index of the column's value in ``values``, or null if not found."""
    if not values:
        return F.lit(None).cast("int")
    values_array = array_literal(
        values, "string" if isinstance(values[0], str) else "long"
    )
    indices = array_literal([None, *range(len(values))], "int")
    return F.get(indices, F.array_position(values_array, column).cast("int"))


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap columns in a single-row generator for ``select`` to block predicate pushdown.

    Catalyst inlines a projected expression into every downstream filter that references it, but
    does not push those filters through a generator.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
