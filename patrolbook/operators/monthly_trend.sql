-- Rows per year and month.
SELECT year_of_stop, month, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE year_of_stop IS NOT NULL AND month IS NOT NULL
GROUP BY year_of_stop, month ORDER BY year_of_stop, month
