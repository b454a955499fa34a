-- The clean lines that have the five area figures and a crime rate.
SELECT *
FROM (SELECT * EXCLUDE (avg_income) FROM enrich_visits_all_sources)
WHERE COLUMNS(*) IS NOT NULL
