-- Rows per non-null vehicle type, no limit.
SELECT vehicle_type, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
ORDER BY total DESC, vehicle_type
