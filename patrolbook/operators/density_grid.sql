-- Points per 0.01-degree cell named by its south-west corner.
SELECT CAST(floor(latitude / 0.01) * 0.01 AS DECIMAL(10, 7)) AS cell_lat,
       CAST(floor(longitude / 0.01) * 0.01 AS DECIMAL(10, 7)) AS cell_lon,
       CAST(count(*) AS BIGINT) AS points
FROM cleaned WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
