-- Shifts, duty hours, stops, charges and stops per hour of each patrol unit.
WITH links AS (
  SELECT DISTINCT u.seqid, s.unit_id, coalesce(s.ended_at > s.started_at, FALSE) AS timed
  FROM stop_units u JOIN patrol_shifts s ON u.shift_id = s.shift_id
), duty AS (
  SELECT unit_id, count(*) AS shifts,
         coalesce(sum(CASE WHEN ended_at > started_at THEN date_diff('microsecond', started_at, ended_at) END), 0) / 3600e6 AS hours
  FROM patrol_shifts GROUP BY unit_id
)
SELECT d.unit_id, CAST(d.shifts AS BIGINT) AS shifts, CAST(d.hours AS DOUBLE) AS duty_hours,
  (SELECT count(DISTINCT seqid) FROM links l WHERE l.unit_id = d.unit_id) AS stops,
  (SELECT count(*) FROM cleaned c JOIN (SELECT DISTINCT unit_id, seqid FROM links) l ON c.seq_id = l.seqid
   WHERE l.unit_id = d.unit_id) AS charges,
  CASE WHEN d.hours > 0 THEN
    (SELECT count(DISTINCT seqid) FROM links l WHERE l.unit_id = d.unit_id AND timed) / d.hours END AS stops_per_hour
FROM duty d
