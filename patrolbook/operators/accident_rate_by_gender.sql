-- Accidents, stops and accident rate of male and female drivers.
SELECT gender,
       CAST(sum(CASE WHEN accident THEN 1 WHEN NOT accident THEN 0 END) AS BIGINT) AS accidents,
       CAST(count(*) AS BIGINT) AS total_stops,
       CAST((20000 * sum(CASE WHEN accident THEN 1 WHEN NOT accident THEN 0 END) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS accident_rate_pct
FROM cleaned WHERE gender IN ('M', 'F') GROUP BY gender
