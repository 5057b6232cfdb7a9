-- Number of map points and their mean position.
SELECT CAST(count(*) AS BIGINT) AS points, CAST(avg(latitude) AS DOUBLE) AS center_lat,
       CAST(avg(longitude) AS DOUBLE) AS center_lon
FROM cleaned WHERE latitude IS NOT NULL AND longitude IS NOT NULL
