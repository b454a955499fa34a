-- Which indicator each clean line sets for its category and its account.
WITH cells AS (
    UNPIVOT (SELECT row_id, visit_date, item_category, customer_id FROM clean_visits)
    ON item_category, customer_id INTO NAME source_column VALUE value
),
levels AS (
    SELECT *, (row_number() OVER (PARTITION BY source_column ORDER BY value) - 1)::INTEGER AS level_index
    FROM (SELECT DISTINCT source_column, value FROM cells WHERE visit_date < TIMESTAMP '2017-12-01')
)
SELECT
    row_id,
    source_column,
    value,
    (SELECT count(*) FROM levels AS own WHERE own.source_column = cells.source_column)::INTEGER
        AS level_count,
    level_index,
    CASE WHEN level_index IS NOT NULL THEN source_column || '_' || value END AS indicator
FROM cells
LEFT JOIN levels USING (source_column, value)
