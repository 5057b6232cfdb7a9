-- Rows per weekday and hour, both known.
SELECT day_of_week, stop_hour, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE day_of_week IS NOT NULL AND stop_hour IS NOT NULL
GROUP BY day_of_week, stop_hour
