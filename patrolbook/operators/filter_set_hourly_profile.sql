-- Rows per hour for each filter set.
-- Continues the statement of filter_set_matches.sql.
SELECT filter_id, stop_hour, CAST(count(*) AS BIGINT) AS total
FROM matches WHERE stop_hour IS NOT NULL GROUP BY filter_id, stop_hour
