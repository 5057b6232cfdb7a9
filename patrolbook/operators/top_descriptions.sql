-- Fifteen most frequent descriptions.
SELECT description, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE description IS NOT NULL GROUP BY description
ORDER BY total DESC, description LIMIT 15
