-- Three distances between each pair of item measures, taken as vectors over the lines.
WITH cells AS (
    SELECT row_id, feature, value
    FROM item_model_input UNPIVOT (value FOR feature IN (
        qty_pog_limit, unit_price, pop2010, lapop1_10, fd_ratio, unemp_rate, dens_sq_mile,
        ${unit_rate}_lag1_by_cat, ${unit_rate}_lag2_by_cat,
        ${value_rate}_lag1_by_cat, ${value_rate}_lag2_by_cat
    ))
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    1 - sum(a.value * b.value) / nullif(sqrt(sum(a.value ** 2) * sum(b.value ** 2)), 0)
        AS cosine_distance,
    sqrt(sum((a.value - b.value) ** 2)) AS euclidean_distance,
    CASE WHEN least(stddev_pop(a.value), stddev_pop(b.value)) >= 1e-9
        THEN 1 - corr(a.value, b.value) END AS correlation_distance
FROM cells AS a
JOIN cells AS b ON a.row_id = b.row_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
