-- Every planned line with its area figures and the category's two latest earlier losses.
WITH planned AS (
    SELECT
        plan_id, address1, item_category,
        item_id::VARCHAR AS item_id,
        customer_id::VARCHAR AS customer_id,
        date_trunc('second', try_strptime(visit_date, [
            '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d',
            '%m/%d/%Y %H:%M:%S', '%m/%d/%Y'
        ])) AS visit_date,
        CASE WHEN regexp_full_match(left(postal_code, 5), '[0-9]+')
            THEN lpad(left(postal_code, 5), 5, '0') END AS zip_code,
        CASE WHEN isfinite(qty_pog_limit) THEN qty_pog_limit END AS qty_pog_limit,
        CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price
    FROM planned_items
),
counts AS (
    SELECT
        address1, item_category, visit_date,
        avg(${unit_rate}) AS ${unit_rate}_lag1_by_cat,
        lag(avg(${unit_rate})) OVER history AS ${unit_rate}_lag2_by_cat,
        avg(${value_rate}) AS ${value_rate}_lag1_by_cat,
        lag(avg(${value_rate})) OVER history AS ${value_rate}_lag2_by_cat
    FROM clean_visits
    GROUP BY address1, item_category, visit_date
    WINDOW history AS (PARTITION BY address1, item_category ORDER BY visit_date)
)
SELECT
    planned.*,
    figures.* EXCLUDE (zip_code, avg_income),
    counts.* EXCLUDE (address1, item_category, visit_date),
    qty_pog_limit + unit_price + pop2010 + lapop1_10 + fd_ratio + unemp_rate + dens_sq_mile
        + ${unit_rate}_lag2_by_cat IS NOT NULL AS scorable
FROM planned
ASOF LEFT JOIN counts
    ON planned.address1 = counts.address1 AND planned.item_category = counts.item_category
    AND planned.visit_date > counts.visit_date
LEFT JOIN figures_by_zip AS figures ON planned.zip_code::INTEGER = figures.zip_code
