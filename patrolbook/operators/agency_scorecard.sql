-- Fifteen sub-agencies with most accidents; counts zero when none.
SELECT sub_agency, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE accident) AS BIGINT) AS accidents,
       CAST(count(*) FILTER (WHERE fatal) AS BIGINT) AS fatalities,
       CAST(count(*) FILTER (WHERE personal_injury) AS BIGINT) AS injuries
FROM cleaned WHERE sub_agency IS NOT NULL GROUP BY sub_agency
ORDER BY accidents DESC, sub_agency LIMIT 15
