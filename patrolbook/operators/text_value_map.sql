-- Raw spellings of free-text columns and their standardised values.
WITH cells AS (
  SELECT 'agency' AS "column", agency AS raw_value FROM raw_all
  UNION ALL SELECT 'subagency', subagency FROM raw_all
  UNION ALL SELECT 'model', model FROM raw_all
  UNION ALL SELECT 'violation_type', violation_type FROM raw_all
  UNION ALL SELECT 'description', description FROM raw_all
  UNION ALL SELECT 'location', location FROM raw_all
  UNION ALL SELECT 'driver_city', driver_city FROM raw_all
  UNION ALL SELECT 'charge', charge FROM raw_all
  UNION ALL SELECT 'article', article FROM raw_all
), counts AS (
  SELECT "column", raw_value, count(*) AS rows FROM cells GROUP BY ALL
)
SELECT "column", raw_value,
  CASE WHEN "column" IN ('agency', 'subagency', 'model') THEN nullif(upper(trim(raw_value, :ws)), '')
       WHEN "column" IN ('charge', 'article') THEN nullif(trim(raw_value, :ws), '')
       ELSE nullif(array_to_string(list_transform(
              regexp_extract_all(lower(trim(raw_value, :ws)), '\p{L}+|\P{L}+'),
              lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(substring(w, 1, 1)) || substring(w, 2) ELSE w END),
            ''), '') END AS value,
  CAST(rows AS BIGINT) AS rows
FROM counts
