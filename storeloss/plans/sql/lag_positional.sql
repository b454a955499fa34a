-- The lag that steps back by lines, and whether it reaches only the line's own visit.
WITH numbered AS (
    SELECT
        row_id, address1, item_category, visit_date,
        avg(${value_rate}) OVER (PARTITION BY address1, item_category, visit_date) AS loss,
        count(DISTINCT visit_date) OVER (PARTITION BY address1, item_category) AS dates,
        row_number() OVER (
            PARTITION BY address1, item_category ORDER BY visit_date DESC, row_id
        ) AS number
    FROM clean_visits
)
SELECT
    row_id, address1, item_category, visit_date,
    CASE WHEN number <= dates - 1 THEN lead(loss, 1) OVER lines END AS lag1,
    CASE WHEN number <= dates - 2 THEN lead(loss, 2) OVER lines END AS lag2,
    (number <= dates - 1 AND lead(visit_date, 1) OVER lines = visit_date)
        OR (number <= dates - 2 AND lead(visit_date, 2) OVER lines = visit_date) AS leaks
FROM numbered
WINDOW lines AS (PARTITION BY address1, item_category ORDER BY number)
