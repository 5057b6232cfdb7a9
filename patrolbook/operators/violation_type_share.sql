-- Count and half-up share of all rows per violation type, null kept.
SELECT violation_type, CAST(count(*) AS BIGINT) AS total,
       CAST((20000 * count(*) + (SELECT count(*) FROM cleaned)) // (2 * (SELECT count(*) FROM cleaned)) AS DOUBLE) / 100 AS pct
FROM cleaned GROUP BY violation_type
