-- Stops of a vehicle at most 30 days after its previous stop, per location.
WITH stops AS (
  SELECT seq_id, min(make) AS make, min(model) AS model, min(color) AS color, min(state) AS state,
         min(date_of_stop) AS d, min(time_of_stop) AS t, min(location) AS location
  FROM cleaned WHERE seq_id IS NOT NULL GROUP BY seq_id
), ordered AS (
  SELECT *, lag(d) OVER (PARTITION BY make, model, color, state ORDER BY d, t NULLS LAST, seq_id) AS before
  FROM stops WHERE make IS NOT NULL AND model IS NOT NULL AND color IS NOT NULL AND state IS NOT NULL AND d IS NOT NULL
)
SELECT location, CAST(count(DISTINCT (make, model, color, state)) AS BIGINT) AS vehicles,
       CAST(count(*) AS BIGINT) AS repeat_stops
FROM ordered WHERE date_diff('day', before, d) <= 30 GROUP BY location
