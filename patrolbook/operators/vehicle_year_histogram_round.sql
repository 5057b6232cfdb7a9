-- Model-year bins of the smallest round width needing at most forty bins.
WITH b AS (
  SELECT min(vehicle_year) AS lo, max(vehicle_year) AS hi FROM cleaned WHERE vehicle_year IS NOT NULL
), w AS (
  SELECT min(width) AS bin_width FROM b,
    (SELECT m * CAST(pow(10, e) AS BIGINT) AS width FROM range(0, 10) t(e), (VALUES (1), (2), (5)) v(m))
  WHERE floor(hi / width) - floor(lo / width) + 1 <= 40
)
SELECT CAST(floor(vehicle_year / bin_width) * bin_width AS INTEGER) AS bin_start,
       CAST(bin_width AS INTEGER) AS bin_width, CAST(count(*) AS BIGINT) AS total
FROM cleaned, w WHERE vehicle_year IS NOT NULL
GROUP BY 1, 2 ORDER BY 1
