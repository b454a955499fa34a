-- Every listed store with whichever public figures there are for it.
SELECT
    store.* REPLACE (
        CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
        CASE WHEN isfinite(longitude) THEN longitude END AS longitude
    ),
    figures.* EXCLUDE (zip_code),
    CASE WHEN isfinite(crime_rate) THEN crime_rate END AS crime_rate
FROM store_directory AS store
LEFT JOIN figures_by_zip AS figures ON try_cast(store.zip_code AS INTEGER) = figures.zip_code
LEFT JOIN city_crime AS crime ON store.state = crime.state AND store.city = crime.city
