-- Each visit that has both store lags, with its store's cadence and its side of the split.
WITH lags AS (
    SELECT DISTINCT
        address1, visit_date, ${value_rate}_lag1_by_store, ${value_rate}_lag2_by_store
    FROM lag_by_store
    WHERE ${value_rate}_lag2_by_store IS NOT NULL
)
SELECT
    * EXCLUDE (visit_number, visits, line_count, ${unit_rate}),
    if(visit_date < TIMESTAMP '2017-12-01', 'train', 'test') AS split
FROM visit_rollup
JOIN lags USING (address1, visit_date)
JOIN (SELECT address1, avg_upc_per_visit, days_between_visits FROM store_profiles) USING (address1)
