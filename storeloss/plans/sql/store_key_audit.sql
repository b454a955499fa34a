-- What each address merges, and whether the directory agrees with it.
SELECT
    line.address1,
    count(*) AS row_count,
    count(DISTINCT visit_date) AS visits,
    count(DISTINCT item_id) AS items,
    count(DISTINCT ship_id) AS outlets,
    count(DISTINCT customer_id) AS accounts,
    count(DISTINCT line.zip_code) AS zips,
    count(entry.address1) > 0 AS in_directory,
    bool_or(entry.zip_code = lpad(line.zip_code::VARCHAR, 5, '0')) AS zip_agrees
FROM clean_visits AS line
LEFT JOIN store_directory AS entry ON line.address1 = entry.address1
GROUP BY line.address1
