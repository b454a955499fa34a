-- The means of each visit's enriched lines, with the visit's place in its store's history.
SELECT
    address1,
    visit_date,
    row_number() OVER (PARTITION BY address1 ORDER BY visit_date) AS visit_number,
    count(*) OVER (PARTITION BY address1) AS visits,
    count(*) AS line_count,
    avg(${unit_rate}) AS ${unit_rate},
    avg(${value_rate}) AS ${value_rate},
    avg(qty_pog_limit) AS qty_pog_limit,
    avg(unit_price) AS unit_price,
    avg(pop2010) AS pop2010,
    avg(lapop1_10) AS lapop1_10,
    avg(fd_ratio) AS fd_ratio,
    avg(unemp_rate) AS unemp_rate,
    avg(dens_sq_mile) AS dens_sq_mile
FROM enrich_visits
GROUP BY address1, visit_date
