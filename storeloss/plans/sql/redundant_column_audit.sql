-- On how many raw lines each dropped column really is redundant.
WITH verdicts AS (
    SELECT
        unnest(['address3', 'duration', 'dist_customer_id', 'pog_version_timestamp']) AS column_name,
        unnest([
            address3 = line.address2,
            duration = 0,
            dist_customer_id = -1,
            date_trunc('second', pog_version_timestamp) = typed.visit_date
        ]) AS holds
    FROM visit_items AS line
    JOIN parse_visits AS typed USING (row_id)
)
SELECT
    column_name,
    count(*) FILTER (holds) AS holding_rows,
    count(*) FILTER (NOT holds) AS breaking_rows,
    count(*) FILTER (holds IS NULL) AS unknown_rows,
    breaking_rows = 0 AS safe_to_drop
FROM verdicts
GROUP BY column_name
