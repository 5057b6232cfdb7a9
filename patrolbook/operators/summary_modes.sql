-- Most common violation type, make, race, gender and the peak hour.
SELECT
  (SELECT violation_type FROM cleaned WHERE violation_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_violation_type,
  (SELECT make FROM cleaned WHERE make IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_make,
  (SELECT race FROM cleaned WHERE race IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_race,
  (SELECT gender FROM cleaned WHERE gender IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_gender,
  (SELECT lpad(CAST(stop_hour AS VARCHAR), 2, '0') || ':00' FROM cleaned WHERE stop_hour IS NOT NULL GROUP BY stop_hour ORDER BY count(*) DESC, stop_hour LIMIT 1) AS peak_hour
