-- Total rows and count and share of five flags.
WITH a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE accident) AS acc, count(*) FILTER (WHERE fatal) AS fat,
         count(*) FILTER (WHERE personal_injury) AS inj, count(*) FILTER (WHERE property_damage) AS pd,
         count(*) FILTER (WHERE alcohol) AS alc
  FROM cleaned
)
SELECT CAST(n AS BIGINT) AS total_records,
  CAST(acc AS BIGINT) AS accidents, CASE WHEN n > 0 THEN CAST((20000 * acc + n) // (2 * n) AS DOUBLE) / 100 END AS accident_pct,
  CAST(fat AS BIGINT) AS fatal, CASE WHEN n > 0 THEN CAST((20000 * fat + n) // (2 * n) AS DOUBLE) / 100 END AS fatal_pct,
  CAST(inj AS BIGINT) AS personal_injuries, CASE WHEN n > 0 THEN CAST((20000 * inj + n) // (2 * n) AS DOUBLE) / 100 END AS personal_injury_pct,
  CAST(pd AS BIGINT) AS property_damage, CASE WHEN n > 0 THEN CAST((20000 * pd + n) // (2 * n) AS DOUBLE) / 100 END AS property_damage_pct,
  CAST(alc AS BIGINT) AS alcohol_related, CASE WHEN n > 0 THEN CAST((20000 * alc + n) // (2 * n) AS DOUBLE) / 100 END AS alcohol_pct
FROM a
