-- True counts of six flags; null when no row knows the flag.
SELECT CAST(sum(CASE WHEN accident THEN 1 WHEN NOT accident THEN 0 END) AS BIGINT) AS total_accidents,
       CAST(sum(CASE WHEN fatal THEN 1 WHEN NOT fatal THEN 0 END) AS BIGINT) AS total_fatalities,
       CAST(sum(CASE WHEN personal_injury THEN 1 WHEN NOT personal_injury THEN 0 END) AS BIGINT) AS total_injuries,
       CAST(sum(CASE WHEN property_damage THEN 1 WHEN NOT property_damage THEN 0 END) AS BIGINT) AS total_property_damage,
       CAST(sum(CASE WHEN alcohol THEN 1 WHEN NOT alcohol THEN 0 END) AS BIGINT) AS alcohol_related,
       CAST(sum(CASE WHEN hazmat THEN 1 WHEN NOT hazmat THEN 0 END) AS BIGINT) AS hazmat_related
FROM cleaned
