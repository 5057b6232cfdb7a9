-- Rows per month with short labels.
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE month IS NOT NULL GROUP BY month ORDER BY month
