-- Each clean line's category loss as last counted at least 28 and 91 days earlier.
WITH counts AS (
    SELECT address1, item_category, visit_date, avg(${value_rate}) AS loss
    FROM clean_visits GROUP BY ALL
)
SELECT
    line.row_id,
    line.address1,
    line.item_category,
    line.visit_date,
    near.visit_date AS lag_date_28d,
    near.loss AS lag_28d,
    far.visit_date AS lag_date_91d,
    far.loss AS lag_91d
FROM clean_visits AS line
ASOF LEFT JOIN counts AS near
    ON line.address1 = near.address1 AND line.item_category = near.item_category
    AND line.visit_date - INTERVAL 28 DAY >= near.visit_date
ASOF LEFT JOIN counts AS far
    ON line.address1 = far.address1 AND line.item_category = far.item_category
    AND line.visit_date - INTERVAL 91 DAY >= far.visit_date
