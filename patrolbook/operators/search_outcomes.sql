-- Rows per applicable search outcome.
SELECT search_outcome, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE search_outcome IS NOT NULL AND search_outcome <> 'Not Applicable'
GROUP BY search_outcome ORDER BY total DESC, search_outcome
