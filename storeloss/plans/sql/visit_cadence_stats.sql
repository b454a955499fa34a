-- Mean and spread of the stores' cadence, per state and overall.
SELECT
    if(grouping(region) = 1, 'all', 'state') AS level,
    coalesce(region, 'all') AS state,
    count(*) AS stores,
    count(*) FILTER (visits = 1) AS single_visit_stores,
    avg(days_between_visits) AS mean_days,
    stddev_samp(days_between_visits) AS stddev_days,
    avg(mean_gap_days) AS mean_gap_days
FROM (SELECT * EXCLUDE (state), coalesce(state, 'unknown') AS region FROM store_profiles)
GROUP BY ROLLUP (region)
