-- Ten locations with most accident rows, null kept.
SELECT location, CAST(count(*) AS BIGINT) AS accidents
FROM cleaned WHERE accident GROUP BY location
ORDER BY accidents DESC, location ASC NULLS LAST LIMIT 10
