-- Zero-filled matrix of the top six races by the top six violation types.
WITH top_race AS (
  SELECT race FROM cleaned WHERE race IS NOT NULL GROUP BY race
  ORDER BY count(*) DESC, race LIMIT 6
), top_type AS (
  SELECT violation_type FROM cleaned WHERE violation_type IS NOT NULL GROUP BY violation_type
  ORDER BY count(*) DESC, violation_type LIMIT 6
), kept AS (
  SELECT race, violation_type FROM cleaned
  WHERE race IN (SELECT race FROM top_race) AND violation_type IN (SELECT violation_type FROM top_type)
), counts AS (
  SELECT race, violation_type, count(*) AS total FROM kept GROUP BY race, violation_type
)
SELECT r.race, t.violation_type, CAST(coalesce(c.total, 0) AS BIGINT) AS total
FROM (SELECT DISTINCT race FROM kept) r
CROSS JOIN (SELECT DISTINCT violation_type FROM kept) t
LEFT JOIN counts c ON c.race = r.race AND c.violation_type = t.violation_type
