-- Neighbouring map cells with at least three times the mean number of accidents.
WITH RECURSIVE cells AS (
  SELECT CAST(floor(latitude / 0.005) AS BIGINT) AS y, CAST(floor(longitude / 0.005) AS BIGINT) AS x,
         count(DISTINCT seq_id) AS accidents, count(DISTINCT seq_id) FILTER (WHERE fatal) AS fatal_accidents
  FROM cleaned WHERE accident AND seq_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1, 2
), dense AS (
  SELECT * FROM cells WHERE accidents * (SELECT count(*) FROM cells) >= 3 * (SELECT sum(accidents) FROM cells)
), reached AS (
  SELECT y, x, y AS ry, x AS rx FROM dense
  UNION
  SELECT d.y, d.x, r.ry, r.rx FROM reached r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1
), clustered AS (
  SELECT y, x, min((ry, rx)) AS root FROM reached GROUP BY y, x
)
SELECT CAST(arg_min(y, (-accidents, y, x)) * 0.005 AS DECIMAL(10, 7)) AS peak_lat,
       CAST(arg_min(x, (-accidents, y, x)) * 0.005 AS DECIMAL(10, 7)) AS peak_lon,
       CAST(count(*) AS BIGINT) AS cells, CAST(sum(accidents) AS BIGINT) AS accidents,
       CAST(sum(fatal_accidents) AS BIGINT) AS fatal_accidents
FROM clustered JOIN dense USING (y, x) GROUP BY root
