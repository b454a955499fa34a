-- Each public figure's coverage, and its correlation with loss.
SELECT
    covariate,
    count(value) AS covered_rows,
    count(DISTINCT address1) FILTER (value IS NOT NULL) AS covered_stores,
    count(value) / count(*) AS coverage,
    CASE WHEN count(DISTINCT value) > 1
            AND count(DISTINCT ${value_rate}) FILTER (value IS NOT NULL) > 1
        THEN corr(value, ${value_rate}) END AS correlation
FROM enrich_visits_all_sources UNPIVOT INCLUDE NULLS (
    value FOR covariate IN (
        pop2010, lapop1_10, fd_ratio, unemp_rate, dens_sq_mile, avg_income, crime_rate
    )
)
GROUP BY covariate
