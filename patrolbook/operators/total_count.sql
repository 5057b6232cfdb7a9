-- Number of cleaned records.
SELECT CAST(count(*) AS BIGINT) AS total_violations FROM cleaned
