-- The typed lines that lack nothing.
SELECT * FROM parse_visits WHERE COLUMNS(*) IS NOT NULL
