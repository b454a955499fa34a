"""Column name constants, grouped by role.

Roles are declared explicitly rather than inferred from the schema, because averaging or dividing
turns every numeric column into a double.
"""

from collections.abc import Sequence

ROW_ID = "row_id"
PLAN_ID = "plan_id"
STORE = "address1"
ACCOUNT = "customer_id"
CATEGORY = "item_category"
ITEM = "item_id"
VISIT = "visit_date"
ZIP = "zip_code"
SITE_TYPE = "site_type"
CLUSTER = "cluster"

# Loss per raw record since the previous visit: in units, in dollars and as a percentage of sales.
UNIT_LOSS = "qty_shrink"
VALUE_LOSS = "shrink_value"
RAW_LOSS_COLUMNS = (UNIT_LOSS, VALUE_LOSS, "shrink_to_sales_value_pct")

# Loss per day since the previous visit, in units and in dollars.
UNIT_RATE = f"{UNIT_LOSS}_per_day"
VALUE_RATE = f"{VALUE_LOSS}_per_day"
RATE_COLUMNS = (UNIT_RATE, VALUE_RATE)
RATE_SOURCE_COLUMNS = {UNIT_RATE: UNIT_LOSS, VALUE_RATE: VALUE_LOSS}
GAP_DAYS = "gap_days"

DATE_COLUMNS = (
    VISIT,
    "prev_visit_date",
    "prev_item_move_date",
    "last_edit_date",
    "creation_date",
)
TIME_FEATURES = tuple(f"{name}_int" for name in DATE_COLUMNS)

# Numeric identifiers. Cleaning casts them to strings so that they are never averaged.
ID_COLUMNS = (
    "ship_list_pk",
    "list_header_id",
    "ship_id",
    ACCOUNT,
    "sales_rep_id",
    "sales_rep_id_2",
    ITEM,
    "old_item_id",
    "item_upc",
    "old_item_upc",
)

# Raw columns that are constant or duplicate another column.
REDUNDANT_COLUMNS = (
    "address3",
    "duration",
    "dist_customer_id",
    "pog_version_timestamp",
)

RACK_FEATURES = ("qty_pog_limit", "unit_price")
FOOD_ACCESS_FEATURES = ("pop2010", "lapop1_10", "fd_ratio")
AREA_FEATURES = (*FOOD_ACCESS_FEATURES, "unemp_rate", "dens_sq_mile")
CADENCE_FEATURES = ("avg_upc_per_visit", "days_between_visits")

BY_ITEM = "_by_item"
BY_CATEGORY = "_by_cat"
BY_STORE = "_by_store"


def lag_name(column: str, period: int, suffix: str = "") -> str:
    """Return the column name for ``column`` lagged by ``period`` visits."""
    return f"{column}_lag{period}{suffix}"


def lag_names(
    columns: Sequence[str], periods: int, suffix: str = ""
) -> tuple[str, ...]:
    """Return the column names for lags 1 through ``periods`` of each column."""
    return tuple(
        lag_name(c, period, suffix) for c in columns for period in range(1, periods + 1)
    )


ITEM_LAGS = lag_names(RATE_COLUMNS, 2, BY_CATEGORY)
FORECAST_LAGS = lag_names([VALUE_RATE], 2, BY_STORE)

# Model inputs are allow-lists of features known before a visit, which prevents data leakage from
# counts or stock levels recorded during the visit.
ITEM_NUMERIC_FEATURES = (*RACK_FEATURES, *AREA_FEATURES, *ITEM_LAGS)
ITEM_CATEGORICAL_FEATURES = (CATEGORY, ACCOUNT)
FORECAST_CONTEXT_FEATURES = (*RACK_FEATURES, *AREA_FEATURES, *CADENCE_FEATURES)
FORECAST_NUMERIC_FEATURES = (*FORECAST_LAGS, *FORECAST_CONTEXT_FEATURES)
ACCOUNT_SHARES = "account_shares"

# Features averaged per store for clustering.
STORE_NUMERIC_FEATURES = (
    *RATE_COLUMNS,
    "pop2010",
    "fd_ratio",
    "unemp_rate",
    "dens_sq_mile",
)
