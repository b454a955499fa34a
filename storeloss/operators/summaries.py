"""Aggregation helpers shared by several reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.sources.local import create_local_df


def aggregate_with_overall(
    df: DataFrame, group_col: str, level: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute the aggregates per group and over all rows. See :func:`union_with_overall`.

    Unlike ``rollup``, this returns the overall row even when the input is empty.
    """
    return union_with_overall(
        df.groupBy(group_col).agg(*aggregates), df.agg(*aggregates), group_col, level
    )


def union_with_overall(
    groups_df: DataFrame, overall_df: DataFrame, group_col: str, level: str
) -> DataFrame:
    """Union group rows, labeled ``level``, with an overall row whose level and group are 'all'."""
    value_cols = overall_df.columns
    labeled_df = groups_df.select(
        F.lit(level).alias("level"), F.col(group_col).cast("string"), *value_cols
    )
    return labeled_df.union(overall_df.select(F.lit("all"), F.lit("all"), *value_cols))


def fill_missing_groups(
    report_df: DataFrame, group_col: str, group_names: Sequence[str]
) -> DataFrame:
    """Return one report row per name in ``group_names``, with zero counts for missing groups."""
    groups_df = create_local_df(
        report_df.sparkSession, [(name,) for name in group_names], f"{group_col} string"
    )
    count_cols = [name for name, data_type in report_df.dtypes if data_type == "bigint"]
    return groups_df.join(report_df, group_col, "left").fillna(0, count_cols)
