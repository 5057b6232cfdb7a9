-- Square cells split into four while they hold more than 500 points, in units of 0.0000001 degrees.
WITH RECURSIVE points AS (
  SELECT CAST(latitude * 10000000 AS BIGINT) AS y, CAST(longitude * 10000000 AS BIGINT) AS x
  FROM cleaned WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), cells AS (
  SELECT 12800000 AS side, y, x, count(*) OVER (PARTITION BY floor(y / 12800000), floor(x / 12800000)) AS n FROM points
  UNION ALL
  SELECT side // 2, y, x, count(*) OVER (PARTITION BY floor(y / (side // 2)), floor(x / (side // 2))) AS n
  FROM cells WHERE n > 500 AND side > 12500
)
SELECT CAST(floor(y / side) * side / 10000000 AS DECIMAL(10, 7)) AS cell_lat,
       CAST(floor(x / side) * side / 10000000 AS DECIMAL(10, 7)) AS cell_lon,
       CAST(side / 10000000 AS DECIMAL(10, 7)) AS side, CAST(count(*) AS BIGINT) AS points
FROM cells WHERE n <= 500 OR side = 12500 GROUP BY 1, 2, 3
