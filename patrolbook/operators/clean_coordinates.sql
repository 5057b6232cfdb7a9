-- Raw and validated coordinates, per raw row.
WITH p AS (
  SELECT latitude AS raw_latitude, longitude AS raw_longitude,
    CASE WHEN regexp_matches(trim(latitude, :ws), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(trim(latitude, :ws) AS DECIMAL(38, 17)) END AS la,
    CASE WHEN regexp_matches(trim(longitude, :ws), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(trim(longitude, :ws) AS DECIMAL(38, 17)) END AS lo
  FROM raw_all
)
SELECT raw_latitude, raw_longitude,
  CAST(CASE WHEN la <> 0 AND la BETWEEN 24 AND 50 THEN la END AS DECIMAL(10, 7)) AS latitude,
  CAST(CASE WHEN lo <> 0 AND lo BETWEEN -125 AND -65 THEN lo END AS DECIMAL(10, 7)) AS longitude
FROM p
