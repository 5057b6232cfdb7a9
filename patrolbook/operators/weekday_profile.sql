-- Seven weekday rows, zero-filled.
WITH days(day_of_week, pos) AS (
  VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4),
         ('Friday', 5), ('Saturday', 6), ('Sunday', 7)
)
SELECT d.day_of_week, CAST(count(c.day_of_week) AS BIGINT) AS total
FROM days d LEFT JOIN cleaned c ON c.day_of_week = d.day_of_week
GROUP BY d.day_of_week, d.pos ORDER BY d.pos
