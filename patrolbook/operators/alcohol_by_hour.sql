-- Alcohol rows per known hour.
SELECT stop_hour, CAST(count(*) AS BIGINT) AS alcohol_violations
FROM cleaned WHERE alcohol AND stop_hour IS NOT NULL GROUP BY stop_hour ORDER BY stop_hour
