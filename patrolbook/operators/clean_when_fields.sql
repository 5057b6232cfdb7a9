-- Parsed date and time and the features derived from them, per raw row.
WITH p AS (
  SELECT date_of_stop AS raw_date, time_of_stop AS raw_time,
    CASE WHEN regexp_matches(date_of_stop, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
           THEN TRY_CAST(regexp_extract(date_of_stop, '/([0-9]{4})$', 1) || '-' ||
                         lpad(regexp_extract(date_of_stop, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                         lpad(regexp_extract(date_of_stop, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0') AS DATE)
         WHEN regexp_matches(date_of_stop, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN TRY_CAST(date_of_stop AS DATE) END AS d0,
    replace(trim(time_of_stop, :ws), '.', ':') AS t0
  FROM raw_all
), q AS (
  SELECT raw_date, raw_time, CASE WHEN year(d0) <= 2026 THEN d0 END AS d,
    CASE WHEN regexp_matches(t0, '^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
          AND CAST(split_part(t0, ':', 1) AS INT) BETWEEN 0 AND 23
          AND CAST(split_part(t0, ':', 2) AS INT) BETWEEN 0 AND 59
          AND CAST(split_part(t0, ':', 3) AS INT) BETWEEN 0 AND 59
         THEN lpad(split_part(t0, ':', 1), 2, '0') || ':' || lpad(split_part(t0, ':', 2), 2, '0')
              || ':' || lpad(split_part(t0, ':', 3), 2, '0') END AS t
  FROM p
)
SELECT raw_date, raw_time, d AS date_of_stop, t AS time_of_stop,
  CAST(CAST(substr(t, 1, 2) AS INT) AS TINYINT) AS stop_hour,
  CASE WHEN t IS NULL THEN 'Unknown'
       WHEN CAST(substr(t, 1, 2) AS INT) BETWEEN 5 AND 11 THEN 'Morning'
       WHEN CAST(substr(t, 1, 2) AS INT) BETWEEN 12 AND 16 THEN 'Afternoon'
       WHEN CAST(substr(t, 1, 2) AS INT) BETWEEN 17 AND 20 THEN 'Evening'
       ELSE 'Night' END AS time_of_day,
  dayname(d) AS day_of_week, CAST(month(d) AS TINYINT) AS month, CAST(year(d) AS SMALLINT) AS year_of_stop
FROM q
