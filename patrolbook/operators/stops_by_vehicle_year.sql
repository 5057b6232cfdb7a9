-- Rows per known vehicle year.
SELECT vehicle_year, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE vehicle_year IS NOT NULL GROUP BY vehicle_year ORDER BY vehicle_year
