-- Rows per known weekday.
SELECT day_of_week, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE day_of_week IS NOT NULL GROUP BY day_of_week
