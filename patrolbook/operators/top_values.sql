-- Top values of five report columns, ranked with ties by value.
WITH cells AS (
  SELECT 'violation_type' AS column_name, violation_type AS value, 10 AS k FROM cleaned
  UNION ALL SELECT 'sub_agency', sub_agency, 10 FROM cleaned
  UNION ALL SELECT 'race', race, 10 FROM cleaned
  UNION ALL SELECT 'vehicle_type', vehicle_type, 10 FROM cleaned
  UNION ALL SELECT 'make', make, 30 FROM cleaned
), counts AS (
  SELECT column_name, value, any_value(k) AS k, count(*) AS total
  FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY total DESC, value) AS rnk
  FROM counts
)
SELECT column_name, value, CAST(total AS BIGINT) AS total, CAST(rnk AS INTEGER) AS rank
FROM ranked WHERE rnk <= k
