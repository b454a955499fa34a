-- The usable public figures of each zip.
WITH income AS (
    SELECT zipcode AS zip_code, avg(DISTINCT avg_income) AS avg_income
    FROM zip_income
    WHERE isfinite(avg_income) AND zipcode NOT IN (0, 99999)
    GROUP BY zipcode
),
listed AS (
    SELECT *
    FROM food_access
    FULL JOIN (SELECT zip AS zip_code, unemp_rate FROM unemployment) USING (zip_code)
    FULL JOIN (
        SELECT zip_zcta AS zip_code, nullif(dens_sq_mile, 0) AS dens_sq_mile FROM pop_density
    ) USING (zip_code)
    FULL JOIN income USING (zip_code)
)
SELECT
    zip_code,
    CASE WHEN isfinite(pop2010) THEN pop2010 END AS pop2010,
    CASE WHEN isfinite(lapop1_10) THEN lapop1_10 END AS lapop1_10,
    CASE WHEN isfinite(fd_ratio) THEN fd_ratio END AS fd_ratio,
    CASE WHEN isfinite(unemp_rate) THEN unemp_rate END AS unemp_rate,
    CASE WHEN isfinite(dens_sq_mile) THEN dens_sq_mile END AS dens_sq_mile,
    avg_income
FROM listed
