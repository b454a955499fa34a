-- The raw lines that do not come through enrichment, with the first reason.
WITH complete AS (
    SELECT row_id
    FROM visit_items
    WHERE COLUMNS(* EXCLUDE (address3, duration, dist_customer_id, pog_version_timestamp)) IS NOT NULL
    INTERSECT
    SELECT row_id FROM visit_items WHERE isfinite(COLUMNS('^(${raw_measures})$'))
)
SELECT
    row_id,
    CASE
        WHEN row_id NOT IN (SELECT row_id FROM complete) THEN 'missing_value'
        WHEN visit_date_int + prev_visit_date_int + prev_item_move_date_int + last_edit_date_int
            + creation_date_int IS NULL THEN 'bad_date'
        WHEN typed.zip_code IS NULL THEN 'bad_postal_code'
        WHEN gap_days = 0 THEN 'zero_gap'
        WHEN pop2010 + lapop1_10 + fd_ratio IS NULL THEN 'no_food_access'
        WHEN unemp_rate IS NULL THEN 'no_unemployment'
        ELSE 'no_density'
    END AS reason,
    line.address1,
    line.postal_code,
    line.visit_date
FROM visit_items AS line
JOIN parse_visits AS typed USING (row_id)
LEFT JOIN figures_by_zip USING (zip_code)
WHERE row_id NOT IN (SELECT row_id FROM enrich_visits)
