-- Rows per time-of-day bucket.
SELECT time_of_day, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE time_of_day IS NOT NULL GROUP BY time_of_day
