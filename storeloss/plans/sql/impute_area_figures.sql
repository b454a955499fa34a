-- Each visited zip's figures, with gaps filled by the median of its hundred or of all zips.
WITH known AS (
    UNPIVOT figures_by_zip ON pop2010, lapop1_10, fd_ratio, unemp_rate, dens_sq_mile
    INTO NAME figure VALUE own
),
wanted AS (
    SELECT
        zip_code,
        zip_code // 100 AS hundred,
        unnest(['pop2010', 'lapop1_10', 'fd_ratio', 'unemp_rate', 'dens_sq_mile']) AS figure
    FROM (SELECT DISTINCT zip_code FROM clean_visits)
)
SELECT
    lpad(zip_code::VARCHAR, 5, '0') AS zip_code,
    figure,
    coalesce(own, nearby, anywhere) AS value,
    CASE
        WHEN own IS NOT NULL THEN 'own'
        WHEN nearby IS NOT NULL THEN 'prefix'
        WHEN anywhere IS NOT NULL THEN 'overall'
        ELSE 'none'
    END AS source
FROM wanted
LEFT JOIN known USING (zip_code, figure)
LEFT JOIN (
    SELECT figure, zip_code // 100 AS hundred, median(own) AS nearby FROM known GROUP BY ALL
) USING (figure, hundred)
LEFT JOIN (SELECT figure, median(own) AS anywhere FROM known GROUP BY ALL) USING (figure)
