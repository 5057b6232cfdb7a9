-- Stops in groups of ten or more, smaller groups counted again with fewer columns.
WITH stops AS (
  SELECT min(year_of_stop) AS year_of_stop, min(race) AS race, min(gender) AS gender, min(sub_agency) AS sub_agency,
         min(month) AS month, min(make) AS make, min(driver_city) AS driver_city
  FROM cleaned WHERE seq_id IS NOT NULL GROUP BY seq_id
), at0 AS (SELECT *, count(*) OVER (PARTITION BY year_of_stop, race, gender, sub_agency, month, make, driver_city) AS n FROM stops
), at1 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY year_of_stop, race, gender, sub_agency, month, make) AS n) FROM at0 WHERE n < 10
), at2 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY year_of_stop, race, gender, sub_agency, month) AS n) FROM at1 WHERE n < 10
), at3 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY year_of_stop, race, gender, sub_agency) AS n) FROM at2 WHERE n < 10
), at4 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY year_of_stop, race, gender) AS n) FROM at3 WHERE n < 10
), shown AS (
  SELECT 0 AS level, * FROM at0 WHERE n >= 10
  UNION ALL SELECT 1, * REPLACE (NULL AS driver_city) FROM at1 WHERE n >= 10
  UNION ALL SELECT 2, * REPLACE (NULL AS driver_city, NULL AS make) FROM at2 WHERE n >= 10
  UNION ALL SELECT 3, * REPLACE (NULL AS driver_city, NULL AS make, NULL AS month) FROM at3 WHERE n >= 10
  UNION ALL SELECT 4, * REPLACE (NULL AS driver_city, NULL AS make, NULL AS month, NULL AS sub_agency) FROM at4 WHERE n >= 10
)
SELECT level, year_of_stop, race, gender, sub_agency, month, make, driver_city, CAST(count(*) AS BIGINT) AS stops
FROM shown GROUP BY ALL
