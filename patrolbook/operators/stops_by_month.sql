-- Rows per known month, years pooled.
SELECT month, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE month IS NOT NULL GROUP BY month ORDER BY month
