"""Coefficient and feature importance tables for fitted models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.models.segmented import SegmentModels
from storeloss.sources.local import create_local_df

_ZERO_TOLERANCE = 1e-8


def coefficient_table(models: SegmentModels, train_df: DataFrame) -> DataFrame:
    """Return the linear model intercept, coefficients and ``train_rows`` count for each segment.

    A one-hot feature is included only if its level occurs in the segment's rows of ``train_df``.
    """
    feature_space = models.space
    segment = models.segment
    rows = [
        (label, term, weight if abs(weight) >= _ZERO_TOLERANCE else 0.0)
        for label, model in models.models.items()
        for term, weight in zip(
            ["intercept", *feature_space.names], [model.intercept, *model.coefficients]
        )
    ]
    schema = (
        f"{segment} {dict(train_df.dtypes)[segment]}, term string, coefficient double"
    )
    coefficients_df = create_local_df(train_df.sparkSession, rows, schema)

    # Each collected set is bounded by the number of fitted levels.
    observed_terms = (
        F.collect_set(F.concat(F.lit(f"{v.column}_"), v.column))
        for v in feature_space.levels
    )
    terms_df = train_df.groupBy(segment).agg(
        F.concat(
            F.lit(["intercept", *feature_space.scaler.measures]), *observed_terms
        ).alias("terms"),
        F.count("*").alias("train_rows"),
    )
    return coefficients_df.join(
        terms_df.select(segment, F.explode("terms").alias("term"), "train_rows"),
        [segment, "term"],
    )


def top_features(spark: SparkSession, models: SegmentModels, top_n: int) -> DataFrame:
    """Return each segment's ``top_n`` features by tree importance, breaking ties by name."""
    names, rows = models.space.names, []
    for label, trees in models.models.items():
        importance = dict(zip(names, trees.importances(len(names)).tolist()))
        ranked = sorted(names, key=lambda name: (-importance[name], name))[:top_n]
        rows += [
            (label, rank, name, importance[name]) for rank, name in enumerate(ranked, 1)
        ]
    label_type = (
        "string" if any(isinstance(label, str) for label in models.models) else "int"
    )
    schema = (
        f"{models.segment} {label_type}, place int, feature string, importance double"
    )
    return create_local_df(spark, rows, schema)
