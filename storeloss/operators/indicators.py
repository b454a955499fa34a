"""One-hot encoding with category levels that are fitted once and reused."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from storeloss.functions.literals import array_literal, index_in, quoted
from storeloss.sources.local import collect_bounded, create_local_df

# Every level becomes a column, so identifiers with higher cardinality cannot be treated as categorical.
MAX_LEVELS = 20_000


@dataclass(frozen=True)
class CategoryLevels:
    """The known values of one categorical column, in code point order.

    With ``mixed``, the column is a map from value to share (e.g. for a visit whose lines span
    several accounts) and the indicators hold those shares. Null or unseen values encode as zeros.
    """

    column: str
    values: tuple[str, ...]
    mixed: bool = False

    @property
    def names(self) -> list[str]:
        """The indicator column names."""
        return [f"{self.column}_{value}" for value in self.values]

    def index(self) -> Column:
        """Return the zero-based index of the active indicator."""
        return index_in(self.values, F.col(self.column))

    def vector(self) -> Column:
        """Return all indicators as an array of doubles."""
        if self.mixed:
            shares = F.col(self.column)
            levels = array_literal(self.values, "string")
            return F.transform(
                levels, lambda level: F.coalesce(shares[level], F.lit(0.0))
            )
        num_levels = len(self.values)
        padded_one_hot = array_literal(
            [0.0] * num_levels + [1.0] + [0.0] * num_levels, "double"
        )
        return F.slice(
            padded_one_hot,
            F.coalesce(num_levels + 1 - self.index(), F.lit(1)),
            num_levels,
        )

    def weighted_sum(self, weights: Column, offset: int) -> Column:
        """Return the dot product of the indicators and the ``weights`` starting at ``offset``."""
        if self.mixed:
            terms = F.transform(
                self.vector(), lambda share, i: share * weights[i + offset]
            )
            return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        return F.coalesce(F.get(weights, self.index() + offset), F.lit(0.0))


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes several columns using their :class:`CategoryLevels`. No level is dropped."""

    levels: tuple[CategoryLevels, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Learn the levels of the given string or map columns in a single pass."""
        if not columns:
            return cls(())
        is_map = {
            name: isinstance(df.schema[name].dataType, MapType) for name in columns
        }
        value_arrays = F.array(
            *(F.map_keys(name) if is_map[name] else F.array(name) for name in columns)
        )
        exploded_df = df.select(F.posexplode(value_arrays)).select(
            "pos", F.explode("col").alias("value")
        )
        level_rows = collect_bounded(
            exploded_df.dropna().distinct(), MAX_LEVELS, "levels"
        )
        return cls(
            tuple(
                CategoryLevels(
                    name,
                    tuple(sorted(v for pos, v in level_rows if pos == i)),
                    is_map[name],
                )
                for i, name in enumerate(columns)
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one indicator column per level, keeping the original columns.

        Column names are case-insensitive, so when levels differ only in case, the later ones get
        the suffixes ``#2``, ``#3`` and so on.
        """
        levels_by_vector_col = {
            f"_indicators{i}": levels for i, levels in enumerate(self.levels)
        }
        name_counts, indicator_exprs = Counter(), []
        for vector_col, levels in levels_by_vector_col.items():
            data_type = "double" if levels.mixed else "int"
            for i, name in enumerate(levels.names):
                name_counts[name.lower()] += 1
                suffix = (
                    f"#{name_counts[name.lower()]}"
                    if name_counts[name.lower()] > 1
                    else ""
                )
                indicator_exprs.append(
                    f"{data_type}({vector_col}[{i}]) AS {quoted(name + suffix)}"
                )
        encoded_df = df.withColumns(
            {name: levels.vector() for name, levels in levels_by_vector_col.items()}
        )
        return encoded_df.selectExpr(*map(quoted, df.columns), *indicator_exprs)

    def describe(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per input row and encoded column, with the name of its active indicator."""
        encoding_structs = [
            F.struct(
                F.lit(levels.column).alias("source_column"),
                F.col(levels.column).alias("value"),
                F.lit(len(levels.values)).alias("level_count"),
                levels.index().alias("level_index"),
            )
            for levels in self.levels
        ]
        indicator_name = F.when(
            F.isnotnull("level_index"), F.concat_ws("_", "source_column", "value")
        )
        return df.select(key, F.inline(F.array(*encoding_structs))).withColumn(
            "indicator", indicator_name
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the levels to Parquet with one row per encoded column."""
        rows = [
            (i, v.column, list(v.values), v.mixed) for i, v in enumerate(self.levels)
        ]
        schema = "place int, source_column string, levels array<string>, mixed boolean"
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by :meth:`save`."""
        rows = sorted(spark.read.parquet(path).collect())
        return cls(
            tuple(
                CategoryLevels(row.source_column, tuple(row.levels), row.mixed)
                for row in rows
            )
        )
