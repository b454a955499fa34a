-- Every clean line with whichever public figures there are for it.
SELECT
    line.* REPLACE (lpad(line.zip_code::VARCHAR, 5, '0') AS zip_code),
    figures.* EXCLUDE (zip_code),
    CASE WHEN isfinite(crime_rate) THEN crime_rate END AS crime_rate
FROM clean_visits AS line
LEFT JOIN figures_by_zip AS figures ON line.zip_code = figures.zip_code
LEFT JOIN city_crime AS crime ON line.state = crime.state AND line.city = crime.city
