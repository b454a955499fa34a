-- Each clean line with its store's mean losses at the previous visits.
WITH lags AS (
    SELECT
        address1, visit_date,
        lag(avg(${unit_rate}), 1) OVER history AS ${unit_rate}_lag1_by_store,
        lag(avg(${unit_rate}), 2) OVER history AS ${unit_rate}_lag2_by_store,
        lag(avg(${value_rate}), 1) OVER history AS ${value_rate}_lag1_by_store,
        lag(avg(${value_rate}), 2) OVER history AS ${value_rate}_lag2_by_store
    FROM clean_visits
    GROUP BY address1, visit_date
    WINDOW history AS (PARTITION BY address1 ORDER BY visit_date)
)
SELECT row_id, ${unit_rate}, ${value_rate}, lags.*
FROM clean_visits
JOIN lags USING (address1, visit_date)
