-- Ten makes with most accident rows.
SELECT make, CAST(count(*) AS BIGINT) AS accident_count
FROM cleaned WHERE accident AND make IS NOT NULL GROUP BY make
ORDER BY accident_count DESC, make ASC LIMIT 10
