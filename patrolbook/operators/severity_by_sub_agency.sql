-- Fifteen sub-agencies with most accidents and their severity counts.
SELECT sub_agency, CAST(count(*) AS BIGINT) AS total_stops,
       CAST(sum(CASE WHEN accident THEN 1 WHEN NOT accident THEN 0 END) AS BIGINT) AS accidents,
       CAST(sum(CASE WHEN fatal THEN 1 WHEN NOT fatal THEN 0 END) AS BIGINT) AS fatalities,
       CAST(sum(CASE WHEN personal_injury THEN 1 WHEN NOT personal_injury THEN 0 END) AS BIGINT) AS injuries,
       CAST(sum(CASE WHEN alcohol THEN 1 WHEN NOT alcohol THEN 0 END) AS BIGINT) AS alcohol_cases
FROM cleaned WHERE sub_agency IS NOT NULL GROUP BY sub_agency
ORDER BY accidents DESC NULLS LAST, sub_agency ASC LIMIT 15
