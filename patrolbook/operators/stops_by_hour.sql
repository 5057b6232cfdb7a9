-- Rows per known hour.
SELECT stop_hour, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE stop_hour IS NOT NULL GROUP BY stop_hour ORDER BY stop_hour
