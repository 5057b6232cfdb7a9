-- Count per gender and its share of all rows.
SELECT gender, CAST(count(*) AS BIGINT) AS total,
       CAST((20000 * count(*) + (SELECT count(*) FROM cleaned)) // (2 * (SELECT count(*) FROM cleaned)) AS DOUBLE) / 100 AS pct
FROM cleaned WHERE gender IS NOT NULL GROUP BY gender
