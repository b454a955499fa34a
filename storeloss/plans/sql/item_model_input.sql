-- The enriched lines that have both category lags.
SELECT
    lagged.*, customer_id, zip_code, qty_pog_limit, unit_price,
    pop2010, lapop1_10, fd_ratio, unemp_rate, dens_sq_mile
FROM lag_by_category AS lagged
JOIN enrich_visits USING (row_id)
WHERE ${unit_rate}_lag2_by_cat IS NOT NULL
