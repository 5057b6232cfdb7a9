-- Hours on duty, stops and accidents in each hour of the week.
WITH slots AS (
  SELECT unnest(range(168)) AS slot
), touched AS (
  SELECT started_at, ended_at, unnest(generate_series(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS h
  FROM patrol_shifts WHERE ended_at > started_at
), duty AS (
  SELECT (isodow(h) - 1) * 24 + hour(h) AS slot,
         sum(date_diff('microsecond', greatest(h, started_at), least(h + INTERVAL 1 HOUR, ended_at))) / 3600e6 AS hours
  FROM touched GROUP BY 1
), stops AS (
  SELECT min(date_of_stop) AS d, min(time_of_stop) AS t, bool_or(accident) AS accident
  FROM cleaned WHERE seq_id IS NOT NULL GROUP BY seq_id
), made AS (
  SELECT (isodow(d) - 1) * 24 + CAST(substring(CAST(t AS VARCHAR), 1, 2) AS INT) AS slot, count(*) AS stops, count_if(accident) AS accidents
  FROM stops WHERE d IS NOT NULL AND t IS NOT NULL GROUP BY 1
)
SELECT dayname(DATE '1970-01-05' + CAST(slot // 24 AS INT)) AS day_of_week, CAST(slot % 24 AS TINYINT) AS stop_hour,
       coalesce(hours, 0) AS duty_hours, CAST(coalesce(stops, 0) AS BIGINT) AS stops, CAST(coalesce(accidents, 0) AS BIGINT) AS accident_stops,
       CASE WHEN hours > 0 THEN coalesce(accidents, 0) / hours END AS accidents_per_duty_hour
FROM slots LEFT JOIN duty USING (slot) LEFT JOIN made USING (slot)
