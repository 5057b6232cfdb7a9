-- Days whose number of records lies over three standard deviations from the mean of the 28 days before.
WITH span AS (
  SELECT sub_agency, unnest(generate_series(min(date_of_stop), max(date_of_stop), INTERVAL 1 DAY))::DATE AS date_of_stop
  FROM cleaned WHERE date_of_stop IS NOT NULL GROUP BY sub_agency
), days AS (
  SELECT s.sub_agency, s.date_of_stop, (SELECT count(*) FROM cleaned c
    WHERE c.sub_agency IS NOT DISTINCT FROM s.sub_agency AND c.date_of_stop = s.date_of_stop) AS records FROM span s
), judged AS (
  SELECT *, count(*) OVER w AS n, sum(records) OVER w AS total, sum(records * records) OVER w AS squares
  FROM days WINDOW w AS (PARTITION BY sub_agency ORDER BY date_of_stop ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT sub_agency, date_of_stop, CAST(records AS BIGINT) AS records, total / 28 AS usual, sqrt((28 * squares - total * total)::DOUBLE) / 28 AS spread
FROM judged WHERE n = 28 AND (28 * records - total) * (28 * records - total) > 9 * (28 * squares - total * total)
