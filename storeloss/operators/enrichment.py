"""Enrich lines with public metrics for each store's area."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloss.columns import AREA_FEATURES, FOOD_ACCESS_FEATURES, ROW_ID, ZIP
from storeloss.functions.literals import array_literal
from storeloss.functions.numbers import finite_or_null, sentinel_to_null
from storeloss.functions.postal import MAX_ZIP, zip_to_string
from storeloss.operators.cleaning import drop_incomplete
from storeloss.operators.joins import join_lookup

# The income source reports state and national totals under these placeholder zips.
_INCOME_AGGREGATE_ZIPS = (0, 99_999)


def build_area_metrics(
    food_access_df: DataFrame,
    unemployment_df: DataFrame,
    pop_density_df: DataFrame,
    *extra_dfs: DataFrame,
) -> DataFrame:
    """Combine the metrics from all sources into one row per zip, treating a density of 0 as null.

    ``extra_dfs`` are additional sources with one row per ``zip_code``.
    """
    density = sentinel_to_null(F.col("dens_sq_mile")).alias("dens_sq_mile")
    source_dfs = [
        food_access_df.select(ZIP, *FOOD_ACCESS_FEATURES),
        unemployment_df.selectExpr(f"zip AS {ZIP}", "unemp_rate"),
        pop_density_df.select(F.col("zip_zcta").alias(ZIP), density),
        *extra_dfs,
    ]
    union_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), source_dfs
    )
    metric_cols = [name for name in union_df.columns if name != ZIP]
    return union_df.groupBy(ZIP).agg(
        *(F.max(finite_or_null(name)).alias(name) for name in metric_cols)
    )


def income_by_zip(income_df: DataFrame) -> DataFrame:
    """Average the distinct income values per zip, excluding state and national totals."""
    complete_df = drop_incomplete(
        income_df.selectExpr(f"zipcode AS {ZIP}", "avg_income")
    )
    valid_df = complete_df.filter(~F.col(ZIP).isin(*_INCOME_AGGREGATE_ZIPS))
    return valid_df.distinct().groupBy(ZIP).agg(F.avg("avg_income").alias("avg_income"))


def join_by_zip(lines_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left join the lines to the output of :func:`build_area_metrics` on the integer zip."""
    # One row per five-digit zip: the broadcast cannot exceed 100,000 rows.
    lookup_df = metrics_df.filter(F.col(ZIP).between(0, MAX_ZIP))
    return lines_df.join(F.broadcast(lookup_df), ZIP, "left")


def join_by_city(
    lines_df: DataFrame, crime_df: DataFrame, row_id: str = ROW_ID
) -> DataFrame:
    """Add ``crime_rate`` by exact match on state and city, keeping unmatched lines."""
    rates_df = crime_df.select(
        "state", "city", finite_or_null("crime_rate").alias("crime_rate")
    )
    return join_lookup(
        lines_df, rates_df.distinct(), ["state", "city"], spread_by=row_id
    )


def enrich_lines(
    lines_df: DataFrame,
    metrics_df: DataFrame,
    crime_df: DataFrame | None = None,
    keep_incomplete: bool = False,
    row_id: str = ROW_ID,
) -> DataFrame:
    """Add the area metrics and optional crime rate, and format the zip as a five-character string.

    Lines with a missing metric are dropped unless ``keep_incomplete`` is set. Crime is optional
    because its source covers few cities.
    """
    enriched_df = join_by_zip(lines_df, metrics_df)
    if crime_df is not None:
        enriched_df = join_by_city(enriched_df, crime_df, row_id)
    input_cols = lines_df.columns
    added_cols = [name for name in enriched_df.columns if name not in input_cols]
    if not keep_incomplete:
        enriched_df = drop_incomplete(enriched_df, added_cols)
    return enriched_df.select(*input_cols, *added_cols).withColumn(
        ZIP, zip_to_string(ZIP)
    )


def missing_metric_reason() -> Column:
    """Return the reason :func:`enrich_lines` rejects a line after the zip join, or null if valid."""
    no_food_access = F.expr(
        " OR ".join(f"{name} IS NULL" for name in FOOD_ACCESS_FEATURES)
    )
    return (
        F.when(no_food_access, "no_food_access")
        .when(F.isnull("unemp_rate"), "no_unemployment")
        .when(F.isnull("dens_sq_mile"), "no_density")
    )


def impute_metrics(
    lines_df: DataFrame,
    metrics_df: DataFrame,
    metric_cols: Sequence[str] = AREA_FEATURES,
) -> DataFrame:
    """Return one row per metric and zip in ``lines_df``, imputing missing values hierarchically.

    ``source`` names the first available origin of ``value``: the zip's ``own`` metric, the median
    over zips with the same three-digit ``prefix``, the ``overall`` median, or ``none``. Exact
    medians are cheap because the number of zips is bounded.
    """
    zip_prefix = F.floor(F.col(ZIP) / 100)
    observed_df = metrics_df.unpivot(ZIP, list(metric_cols), "figure", "own").filter(
        "own IS NOT NULL"
    )
    prefix_medians_df = observed_df.groupBy("figure", zip_prefix.alias("hundred")).agg(
        F.median("own").alias("prefix")
    )
    overall_medians_df = observed_df.groupBy("figure").agg(
        F.median("own").alias("overall")
    )

    metric_name = F.explode(array_literal(metric_cols, "string"))
    keys_df = (
        lines_df.select(ZIP)
        .distinct()
        .withColumns({"hundred": zip_prefix, "figure": metric_name})
    )
    candidates_df = (
        keys_df.join(observed_df, [ZIP, "figure"], "left")
        .join(prefix_medians_df, ["figure", "hundred"], "left")
        .join(overall_medians_df, "figure", "left")
    )
    source_cols = ("own", "prefix", "overall")
    source = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in source_cols), F.lit("none")
    )
    return candidates_df.select(
        ZIP,
        "figure",
        F.coalesce(*source_cols).alias("value"),
        source.alias("source"),
    )


def build_imputed_area_metrics(lines_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return :func:`build_area_metrics` rows for the zips in ``lines_df``, with nulls imputed."""
    by_zip = impute_metrics(lines_df, metrics_df).groupBy(ZIP)
    return by_zip.pivot("figure", list(AREA_FEATURES)).max("value")
