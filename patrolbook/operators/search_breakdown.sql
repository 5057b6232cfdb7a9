-- Rows by whether a search was conducted, null kept.
SELECT search_conducted, CAST(count(*) AS BIGINT) AS total FROM cleaned GROUP BY search_conducted
