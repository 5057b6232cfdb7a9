-- Fifteen most frequent non-null makes.
SELECT make, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE make IS NOT NULL GROUP BY make
ORDER BY total DESC, make ASC LIMIT 15
