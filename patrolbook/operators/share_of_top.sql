-- Pie shares among the shown values of three columns, one decimal.
WITH cells AS (
  SELECT 'violation_type' AS column_name, violation_type AS value, 6 AS k FROM cleaned
  UNION ALL SELECT 'vehicle_type', vehicle_type, 10 FROM cleaned
  UNION ALL SELECT 'gender', gender, 1000000000 FROM cleaned
), counts AS (
  SELECT column_name, value, any_value(k) AS k, count(*) AS total
  FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
), shown AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY total DESC, value) AS rnk
    FROM counts) WHERE rnk <= k
)
SELECT column_name, value, CAST(total AS BIGINT) AS total,
       CAST((2000 * total + sum(total) OVER (PARTITION BY column_name))
            // (2 * sum(total) OVER (PARTITION BY column_name)) AS DOUBLE) / 10 AS share_pct
FROM shown
