-- Each clean line's previous loss, from the finest level that has one.
WITH of_item AS (
    SELECT address1, item_category, item_id, visit_date, avg(${value_rate}) AS loss
    FROM clean_visits GROUP BY ALL
),
of_category AS (
    SELECT address1, item_category, visit_date, avg(${value_rate}) AS loss
    FROM clean_visits GROUP BY ALL
),
of_store AS (
    SELECT address1, visit_date, avg(${value_rate}) AS loss FROM clean_visits GROUP BY ALL
)
SELECT
    line.row_id,
    line.address1,
    line.visit_date,
    CASE
        WHEN i.loss IS NOT NULL THEN 'item'
        WHEN c.loss IS NOT NULL THEN 'category'
        WHEN s.loss IS NOT NULL THEN 'store'
        ELSE 'none'
    END AS level,
    coalesce(i.visit_date, c.visit_date, s.visit_date) AS lag_date,
    coalesce(i.loss, c.loss, s.loss) AS lag1
FROM clean_visits AS line
ASOF LEFT JOIN of_item AS i
    ON line.address1 = i.address1 AND line.item_category = i.item_category
    AND line.item_id = i.item_id AND line.visit_date > i.visit_date
ASOF LEFT JOIN of_category AS c
    ON line.address1 = c.address1 AND line.item_category = c.item_category
    AND line.visit_date > c.visit_date
ASOF LEFT JOIN of_store AS s ON line.address1 = s.address1 AND line.visit_date > s.visit_date
