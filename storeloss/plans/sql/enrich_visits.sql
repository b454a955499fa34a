-- The clean lines that have the five area figures.
SELECT *
FROM (SELECT * EXCLUDE (avg_income, crime_rate) FROM enrich_visits_all_sources)
WHERE COLUMNS(*) IS NOT NULL
