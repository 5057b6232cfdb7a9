-- Headline figures and the busiest sub-agency.
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE accident) AS BIGINT) AS accidents,
       CAST(count(*) FILTER (WHERE fatal) AS BIGINT) AS fatalities,
       CAST(count(*) FILTER (WHERE personal_injury) AS BIGINT) AS injuries,
       CAST(count(*) FILTER (WHERE alcohol) AS BIGINT) AS alcohol_cases,
       coalesce((SELECT sub_agency FROM cleaned WHERE sub_agency IS NOT NULL GROUP BY 1
                 ORDER BY count(*) DESC, 1 LIMIT 1), 'N/A') AS busiest_sub_agency
FROM cleaned
