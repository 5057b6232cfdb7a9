-- Twenty accident locations with mean position rounded half away from zero.
WITH g AS (
  SELECT location,
         sum(CAST(latitude * 10000000 AS HUGEINT)) AS s_lat,
         sum(CAST(longitude * 10000000 AS HUGEINT)) AS s_lon,
         count(*) AS n,
         sum(CASE WHEN accident THEN 1 WHEN NOT accident THEN 0 END) AS acc
  FROM cleaned
  WHERE accident AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY location
)
SELECT location,
       sign(s_lat) * CAST((2 * abs(s_lat) + 10 * n) // (20 * n) AS DOUBLE) / 1000000 AS avg_lat,
       sign(s_lon) * CAST((2 * abs(s_lon) + 10 * n) // (20 * n) AS DOUBLE) / 1000000 AS avg_lon,
       CAST(n AS BIGINT) AS total_incidents, CAST(acc AS BIGINT) AS accidents
FROM g ORDER BY accidents DESC, location ASC NULLS LAST LIMIT 20
