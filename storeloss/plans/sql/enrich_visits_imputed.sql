-- The clean lines with the five area figures, gaps filled.
WITH filled AS (
    PIVOT impute_area_figures
    ON figure IN ('pop2010', 'lapop1_10', 'fd_ratio', 'unemp_rate', 'dens_sq_mile')
    USING max(value) GROUP BY zip_code
)
SELECT line.* EXCLUDE (zip_code), filled.*
FROM clean_visits AS line
JOIN filled ON line.zip_code = filled.zip_code::INTEGER
WHERE COLUMNS(filled.*) IS NOT NULL
