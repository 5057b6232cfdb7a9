-- Raw spellings of state, race, gender and search fields and their values.
WITH cells AS (
  SELECT 'state' AS "column", state AS raw_value FROM raw_all
  UNION ALL SELECT 'driver_state', driver_state FROM raw_all
  UNION ALL SELECT 'dl_state', dl_state FROM raw_all
  UNION ALL SELECT 'race', race FROM raw_all
  UNION ALL SELECT 'gender', gender FROM raw_all
  UNION ALL SELECT 'search_disposition', search_disposition FROM raw_all
  UNION ALL SELECT 'search_outcome', search_outcome FROM raw_all
  UNION ALL SELECT 'search_type', search_type FROM raw_all
), counts AS (
  SELECT "column", raw_value, count(*) AS rows FROM cells GROUP BY ALL
)
SELECT "column", raw_value,
  CASE WHEN "column" IN ('state', 'driver_state', 'dl_state') THEN
         CASE WHEN length(upper(trim(raw_value, :ws))) = 2 THEN upper(trim(raw_value, :ws)) END
       WHEN "column" = 'race' THEN
         CASE WHEN upper(trim(raw_value, :ws)) IN ('NAN', '', 'UNKNOWN', 'U') THEN NULL ELSE upper(trim(raw_value, :ws)) END
       WHEN "column" = 'gender' THEN
         CASE WHEN upper(trim(raw_value, :ws)) IN ('M', 'F') THEN upper(trim(raw_value, :ws)) ELSE 'Unknown' END
       ELSE CASE WHEN raw_value IS NULL OR trim(raw_value, :ws) IN ('', 'nan') THEN 'Not Applicable'
                 ELSE trim(raw_value, :ws) END
  END AS value,
  CAST(rows AS BIGINT) AS rows
FROM counts
