-- Each store's silhouette among the site types, from the distances of all pairs.
WITH measures AS (
    SELECT address1, site_type, measure, value
    FROM store_profiles UNPIVOT (value FOR measure IN (
        ${unit_rate}, ${value_rate}, pop2010, fd_ratio, unemp_rate, dens_sq_mile
    ))
),
scores AS (
    SELECT
        *,
        CASE WHEN stddev_pop(value) OVER stores >= 1e-9
            THEN (value - avg(value) OVER stores) / stddev_pop(value) OVER stores ELSE 0 END AS score
    FROM measures
    WINDOW stores AS (PARTITION BY measure)
    QUALIFY site_type IS NOT NULL
),
distances AS (
    SELECT
        a.address1, a.site_type, b.address1 AS other, b.site_type AS other_type,
        sqrt(sum((a.score - b.score) ** 2)) AS distance
    FROM scores AS a
    JOIN scores AS b USING (measure)
    GROUP BY ALL
),
means AS (
    SELECT address1, site_type, other_type, avg(distance) FILTER (other != address1) AS distance
    FROM distances
    GROUP BY ALL
)
SELECT
    address1,
    site_type,
    min(distance) FILTER (other_type = site_type) AS own_distance,
    min(distance) FILTER (other_type != site_type) AS other_distance,
    coalesce((other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0), 0)
        AS silhouette
FROM means
GROUP BY address1, site_type
