-- Each store's newest visit, with the lags and date of the visit after it.
SELECT
    address1,
    visit_date,
    visit_date + to_seconds(floor(days_between_visits * 86400 + 0.5)) AS next_visit,
    ${value_rate} AS lag1,
    ${value_rate}_lag1_by_store AS lag2,
    qty_pog_limit, unit_price, pop2010, lapop1_10, fd_ratio, unemp_rate, dens_sq_mile,
    avg_upc_per_visit, days_between_visits
FROM forecast_input
QUALIFY visit_date = max(visit_date) OVER (PARTITION BY address1)
