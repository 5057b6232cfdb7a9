-- Rows per known date.
SELECT date_of_stop, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE date_of_stop IS NOT NULL GROUP BY date_of_stop ORDER BY date_of_stop
