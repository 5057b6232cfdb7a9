-- Per date: rows, four severity counts and distinct active sub-agencies.
SELECT date_of_stop, CAST(count(*) AS BIGINT) AS total_violations,
       CAST(sum(CASE WHEN accident THEN 1 WHEN NOT accident THEN 0 END) AS BIGINT) AS total_accidents,
       CAST(sum(CASE WHEN fatal THEN 1 WHEN NOT fatal THEN 0 END) AS BIGINT) AS total_fatalities,
       CAST(sum(CASE WHEN personal_injury THEN 1 WHEN NOT personal_injury THEN 0 END) AS BIGINT) AS total_injuries,
       CAST(sum(CASE WHEN alcohol THEN 1 WHEN NOT alcohol THEN 0 END) AS BIGINT) AS alcohol_related,
       CAST(count(DISTINCT sub_agency) AS BIGINT) AS agencies_active
FROM cleaned GROUP BY date_of_stop ORDER BY date_of_stop
