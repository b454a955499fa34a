-- Each store's means over its enriched lines, its cadence and its directory entry.
WITH stores AS (
    SELECT
        address1,
        avg(${unit_rate}) AS ${unit_rate},
        avg(${value_rate}) AS ${value_rate},
        avg(qty_pog_limit) AS qty_pog_limit,
        avg(unit_price) AS unit_price,
        avg(pop2010) AS pop2010,
        avg(lapop1_10) AS lapop1_10,
        avg(fd_ratio) AS fd_ratio,
        avg(unemp_rate) AS unemp_rate,
        avg(dens_sq_mile) AS dens_sq_mile,
        count(*) / count(DISTINCT visit_date) AS avg_upc_per_visit,
        count(DISTINCT visit_date) AS visits,
        min(visit_date) AS first_visit,
        max(visit_date) AS last_visit,
        (max(visit_date_int) - min(visit_date_int)) // 86400 AS span
    FROM enrich_visits
    GROUP BY address1
)
SELECT
    * EXCLUDE (span, latitude, longitude),
    span / visits AS days_between_visits,
    span / nullif(visits - 1, 0) AS mean_gap_days
FROM stores
LEFT JOIN store_directory USING (address1)
