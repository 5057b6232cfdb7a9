-- Raw make, colour and year spellings and their canonical values.
WITH cells AS (
  SELECT 'make' AS "column", make AS raw_value FROM raw_all
  UNION ALL SELECT 'color', color FROM raw_all
  UNION ALL SELECT 'year', year FROM raw_all
), counts AS (
  SELECT "column", raw_value, count(*) AS rows FROM cells GROUP BY ALL
), keyed AS (
  SELECT *, nullif(upper(trim(raw_value, :ws)), '') AS k,
         CASE WHEN regexp_matches(trim(raw_value, :ws), '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN TRY_CAST(trim(raw_value, :ws) AS DECIMAL(38, 17)) END AS y0
  FROM counts
)
SELECT "column", raw_value,
  CASE WHEN "column" = 'make' THEN CASE WHEN m.code IS NOT NULL THEN m.make ELSE k END
       WHEN "column" = 'color' THEN CASE WHEN c.code IS NOT NULL THEN c.color ELSE k END
       ELSE CAST(CAST(CASE WHEN y0 = floor(y0) AND y0 BETWEEN 1960 AND 2026 THEN y0 END AS SMALLINT) AS VARCHAR)
  END AS value,
  CAST(rows AS BIGINT) AS rows
FROM keyed
LEFT JOIN make_lookup m ON "column" = 'make' AND m.code = k
LEFT JOIN color_lookup c ON "column" = 'color' AND c.code = k
