"""Build the training and scoring feature tables for the item and store forecast models."""

from pyspark.sql import DataFrame

from storeloss.columns import (
    ACCOUNT,
    BY_CATEGORY,
    BY_STORE,
    CATEGORY,
    ITEM,
    ITEM_NUMERIC_FEATURES,
    PLAN_ID,
    RATE_COLUMNS,
    ROW_ID,
    STORE,
    VISIT,
    ZIP,
    lag_names,
)
from storeloss.functions.numbers import all_present
from storeloss.operators.cleaning import drop_incomplete, parse_planned_lines
from storeloss.operators.enrichment import enrich_lines
from storeloss.operators.history import with_previous_visits
from storeloss.operators.joins import join_lookup
from storeloss.operators.lags import lag_by_visit, lag_from_history, visit_means
from storeloss.operators.stores import all_lines_name
from storeloss.sources.storage import materialize

LAG_PERIODS = 2
_CATEGORY_KEYS = (STORE, CATEGORY)


def item_rows(
    lines_df: DataFrame, metrics_df: DataFrame, stores_df: DataFrame | None = None
) -> DataFrame:
    """Build features for clean lines with all area metrics and two prior visits of their category.

    Lags are computed from all of ``lines_df``, which should be materialized. ``stores_df`` holds
    store attributes to join, such as the segment.
    """
    features_df = enrich_lines(lines_df, metrics_df)
    if stores_df is not None:
        features_df = join_lookup(
            features_df, stores_df, [STORE], spread_by=ROW_ID, keys_from=lines_df
        )
    return lag_by_visit(
        features_df,
        _CATEGORY_KEYS,
        RATE_COLUMNS,
        LAG_PERIODS,
        BY_CATEGORY,
        keep_incomplete=False,
        history=lines_df,
    )


def forecast_rows(visits_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Build features for aggregated visits with counted lines and two prior visits to their store.

    ``stores_df`` holds the store attributes to join: the cadence and, usually, the segment.
    """
    history_cols = [all_lines_name(rate) for rate in RATE_COLUMNS]
    lag_renames = dict(
        zip(
            lag_names(history_cols, LAG_PERIODS),
            lag_names(RATE_COLUMNS, LAG_PERIODS, BY_STORE),
        )
    )
    enriched_df = join_lookup(visits_df, stores_df, [STORE], spread_by=VISIT)
    lagged_df = with_previous_visits(
        enriched_df, [STORE], history_cols, LAG_PERIODS
    ).withColumnsRenamed(lag_renames)
    return drop_incomplete(
        lagged_df.filter("line_count > 0"), lag_renames.values()
    ).drop(*history_cols)


def build_category_history(lines_df: DataFrame) -> DataFrame:
    """Compute mean loss rates per store, category and visit for :func:`build_planned_features`."""
    return visit_means(lines_df, _CATEGORY_KEYS, RATE_COLUMNS)


def build_planned_features(
    planned_df: DataFrame,
    history_df: DataFrame,
    metrics_df: DataFrame,
    stores_df: DataFrame | None = None,
) -> DataFrame:
    """Add the numeric item features to every raw planned line; it is ``scorable`` if none are missing."""
    features_df = parse_planned_lines(planned_df)
    store_cols = []
    if stores_df is not None:
        features_df = join_lookup(features_df, stores_df, [STORE], spread_by=PLAN_ID)
        store_cols = stores_df.drop(STORE).columns
    features_df = lag_from_history(
        materialize(features_df),
        history_df,
        _CATEGORY_KEYS,
        RATE_COLUMNS,
        LAG_PERIODS,
        BY_CATEGORY,
        row_id=PLAN_ID,
    )
    features_df = enrich_lines(features_df, metrics_df, keep_incomplete=True)
    return features_df.select(
        *(
            PLAN_ID,
            STORE,
            VISIT,
            ITEM,
            CATEGORY,
            ACCOUNT,
            ZIP,
            *store_cols,
            *ITEM_NUMERIC_FEATURES,
        ),
        all_present(features_df, ITEM_NUMERIC_FEATURES).alias("scorable"),
    )
