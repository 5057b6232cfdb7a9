-- Ten most frequent non-null arrest types.
SELECT arrest_type, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE arrest_type IS NOT NULL GROUP BY arrest_type
ORDER BY total DESC, arrest_type ASC LIMIT 10
