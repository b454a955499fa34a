-- Missing, distinct and most frequent values of every raw column.
WITH texts AS (
    SELECT
        COLUMNS(lambda name: NOT regexp_matches(name, '^(${raw_measures})$'))::VARCHAR,
        CASE WHEN isfinite(COLUMNS('^(${raw_measures})$'))
            THEN (COLUMNS('^(${raw_measures})$') + 0.0)::VARCHAR END AS "\1"
    FROM visit_items
),
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing_count,
    count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    count(value) = 1 AS is_constant
FROM counts
GROUP BY column_name
