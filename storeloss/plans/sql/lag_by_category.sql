-- Each clean line with its category's mean losses at the previous visits.
WITH lags AS (
    SELECT
        address1, item_category, visit_date,
        lag(avg(${unit_rate}), 1) OVER history AS ${unit_rate}_lag1_by_cat,
        lag(avg(${unit_rate}), 2) OVER history AS ${unit_rate}_lag2_by_cat,
        lag(avg(${value_rate}), 1) OVER history AS ${value_rate}_lag1_by_cat,
        lag(avg(${value_rate}), 2) OVER history AS ${value_rate}_lag2_by_cat
    FROM clean_visits
    GROUP BY address1, item_category, visit_date
    WINDOW history AS (PARTITION BY address1, item_category ORDER BY visit_date)
)
SELECT row_id, ${unit_rate}, ${value_rate}, lags.*
FROM clean_visits
JOIN lags USING (address1, item_category, visit_date)
