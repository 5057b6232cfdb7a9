-- Measured speeds of speeding records per location and posted limit.
WITH clocked AS (
  SELECT location, TRY_CAST(m.posted AS INTEGER) AS speed_limit, TRY_CAST(m.speed AS INTEGER) AS speed
  FROM (SELECT location, regexp_extract(description,
          '(?is)speed limit of ([0-9]{1,3}) mph.*?clocked at ([0-9]{1,3}) mph', ['posted', 'speed']) AS m
        FROM cleaned)
)
SELECT location, speed_limit, CAST(count(*) AS BIGINT) AS records,
       list_sort(list(speed))[CAST((85 * count(*) + 99) // 100 AS BIGINT)] AS p85_speed,
       max(speed) AS max_speed, avg(speed - speed_limit) AS mean_over
FROM clocked WHERE speed IS NOT NULL GROUP BY location, speed_limit
