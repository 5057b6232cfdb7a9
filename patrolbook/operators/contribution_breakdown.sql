-- Count and one-decimal share of contributed true, false and unknown.
SELECT coalesce(CAST(contributed_to_accident AS VARCHAR), 'unknown') AS contributed,
       CAST(count(*) AS BIGINT) AS total,
       CAST((2000 * count(*) + (SELECT count(*) FROM cleaned)) // (2 * (SELECT count(*) FROM cleaned)) AS DOUBLE) / 10 AS pct
FROM cleaned GROUP BY 1
