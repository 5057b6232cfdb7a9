-- Fifteen non-null locations with most rows.
SELECT location, CAST(count(*) AS BIGINT) AS incident_count
FROM cleaned WHERE location IS NOT NULL GROUP BY location
ORDER BY incident_count DESC, location ASC NULLS LAST LIMIT 15
