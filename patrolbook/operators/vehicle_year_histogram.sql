-- Forty equal-width bins of model years between the minimum and the maximum.
WITH b0 AS (
  SELECT min(vehicle_year) AS lo0, max(vehicle_year) AS hi0 FROM cleaned WHERE vehicle_year IS NOT NULL
), b AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE CAST(lo0 AS DOUBLE) END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE CAST(hi0 AS DOUBLE) END AS hi
  FROM b0 WHERE lo0 IS NOT NULL
), edges AS (
  SELECT i AS bin, lo + (i - 1) * ((hi - lo) / 40) AS bin_start,
         CASE WHEN i = 40 THEN hi ELSE lo + i * ((hi - lo) / 40) END AS bin_end
  FROM b, range(1, 41) t(i)
)
SELECT CAST(e.bin AS INTEGER) AS bin, e.bin_start, e.bin_end,
       CAST(count(c.vehicle_year) AS BIGINT) AS total
FROM edges e LEFT JOIN cleaned c
  ON c.vehicle_year >= e.bin_start AND (c.vehicle_year < e.bin_end OR (e.bin = 40 AND c.vehicle_year <= e.bin_end))
GROUP BY e.bin, e.bin_start, e.bin_end ORDER BY e.bin
