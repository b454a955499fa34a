-- The state of each lookup's keys, and the clean lines that it can serve.
WITH listings (table_name, key) AS (
    SELECT 'food_access', zip_code::VARCHAR FROM food_access
    UNION ALL SELECT 'unemployment', zip::VARCHAR FROM unemployment
    UNION ALL SELECT 'pop_density', zip_zcta::VARCHAR FROM pop_density
    UNION ALL SELECT 'zip_income', zipcode::VARCHAR FROM zip_income
    UNION ALL SELECT 'city_crime', length(state) || ':' || state || city FROM city_crime
    UNION ALL SELECT 'store_directory', address1 FROM store_directory
),
uses (table_name, key) AS (
    SELECT unnest(['food_access', 'unemployment', 'pop_density', 'zip_income']), zip_code::VARCHAR
    FROM clean_visits
    UNION ALL SELECT 'city_crime', length(state) || ':' || state || city FROM clean_visits
    UNION ALL SELECT 'store_directory', address1 FROM clean_visits
)
SELECT
    table_name,
    sum(listed)::BIGINT AS row_count,
    coalesce(sum(listed) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
    count(key) AS distinct_keys,
    count(key) FILTER (listed > 1) AS repeated_keys,
    count(key) FILTER (used IS NULL) AS unused_keys,
    coalesce(sum(used), 0)::BIGINT AS matched_rows,
    (SELECT count(*) FROM clean_visits) - coalesce(sum(used), 0)::BIGINT AS unmatched_rows
FROM (SELECT table_name, key, count(*) AS listed FROM listings GROUP BY ALL)
LEFT JOIN (SELECT table_name, key, count(*) AS used FROM uses GROUP BY ALL) USING (table_name, key)
GROUP BY table_name
