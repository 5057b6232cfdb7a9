-- Rows per date for each filter set.
-- Continues the statement of filter_set_matches.sql.
SELECT filter_id, date_of_stop, CAST(count(*) AS BIGINT) AS total
FROM matches WHERE date_of_stop IS NOT NULL GROUP BY filter_id, date_of_stop
