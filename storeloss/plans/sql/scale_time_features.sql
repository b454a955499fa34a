-- The five time features, scaled by the range that they span together on the training lines.
WITH bounds AS (
    SELECT min(least(*COLUMNS('_int$'))) AS lowest, max(greatest(*COLUMNS('_int$'))) AS highest
    FROM clean_visits
    WHERE visit_date < TIMESTAMP '2017-12-01'
)
SELECT
    row_id,
    if(visit_date < TIMESTAMP '2017-12-01', 'train', 'test') AS split,
    CASE WHEN (SELECT lowest = highest FROM bounds) THEN 0
        ELSE (COLUMNS('^(.*_int)$') - (SELECT lowest FROM bounds)) / (SELECT highest - lowest FROM bounds)
    END AS "\1"
FROM clean_visits
