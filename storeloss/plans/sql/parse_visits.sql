-- Every raw line, typed, with its zip, gap, daily loss rates and epoch seconds.
WITH typed AS (
    SELECT
        row_id, address1, address2, city, state, item_category,
        COLUMNS('^(ship_|list_header|customer_id|sales_rep|(old_)?item_(id|upc))')::VARCHAR,
        CASE WHEN isfinite(COLUMNS('^(${raw_measures})$'))
            THEN COLUMNS('^(${raw_measures})$') END AS "\1",
        date_trunc('second', try_strptime(COLUMNS('^(.*_date)$'), [
            '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d',
            '%m/%d/%Y %H:%M:%S', '%m/%d/%Y'
        ])) AS "\1",
        CASE WHEN regexp_full_match(left(postal_code, 5), '[0-9]+')
            THEN try_cast(left(postal_code, 5) AS INTEGER) END AS zip_code
    FROM visit_items
)
SELECT
    *,
    floor((epoch(visit_date) - epoch(prev_visit_date)) / 86400)::BIGINT AS gap_days,
    ${unit_loss} / nullif(gap_days, 0) AS ${unit_rate},
    ${value_loss} / nullif(gap_days, 0) AS ${value_rate},
    epoch(COLUMNS('^(.*_date)$'))::BIGINT AS "\1_int"
FROM typed
