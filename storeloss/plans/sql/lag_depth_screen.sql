-- How many clean lines have a lag of each level and depth, and how well it foretells their loss.
WITH keyed AS (
    SELECT
        ${value_rate} AS loss, visit_date,
        unnest(['store', 'category', 'item']) AS level,
        unnest([[address1], [address1, item_category], [address1, item_category, item_id]]) AS key
    FROM clean_visits
),
lags AS (
    SELECT
        key, visit_date,
        [lag(avg(loss), 1) OVER history, lag(avg(loss), 2) OVER history, lag(avg(loss), 3) OVER history]
            AS earlier
    FROM keyed
    GROUP BY key, visit_date
    WINDOW history AS (PARTITION BY key ORDER BY visit_date)
)
SELECT
    level, depth,
    count(past) AS covered_rows,
    count(past) / count(*) AS coverage,
    sqrt(avg((past - loss) ^ 2)) AS rmse,
    corr(past, loss) AS correlation
FROM (
    SELECT level, loss, unnest([1, 2, 3]) AS depth, unnest(earlier) AS past
    FROM keyed JOIN lags USING (key, visit_date)
)
GROUP BY level, depth
