-- Each store's line count, and the dates and mean losses of its two latest visits.
SELECT
    address1,
    (sum(count(*)) OVER (PARTITION BY address1))::BIGINT AS row_count,
    visit_date AS last_visit,
    lag(visit_date) OVER history AS previous_visit,
    avg(${value_rate}) AS lag1,
    lag(avg(${value_rate})) OVER history AS lag2
FROM clean_visits
GROUP BY address1, visit_date
WINDOW history AS (PARTITION BY address1 ORDER BY visit_date)
QUALIFY lead(visit_date) OVER history IS NULL
