-- Per account, the lines that each step keeps.
SELECT
    coalesce(customer_id::VARCHAR, 'unknown') AS customer_id,
    count(*) AS raw_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM clean_visits)) AS clean_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM enrich_visits)) AS enriched_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM enrich_visits_with_crime)) AS crime_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM item_model_input)) AS item_model_rows,
    avg((row_id IN (SELECT row_id FROM item_model_input))::INTEGER) AS kept_share
FROM visit_items
GROUP BY 1
