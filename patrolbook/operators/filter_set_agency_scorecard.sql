-- Sub-agency scorecard for each filter set.
-- Continues the statement of filter_set_matches.sql.
SELECT filter_id, sub_agency, total, accidents, fatalities, injuries FROM (
  SELECT filter_id, sub_agency, CAST(count(*) AS BIGINT) AS total,
         CAST(count(*) FILTER (WHERE accident) AS BIGINT) AS accidents,
         CAST(count(*) FILTER (WHERE fatal) AS BIGINT) AS fatalities,
         CAST(count(*) FILTER (WHERE personal_injury) AS BIGINT) AS injuries,
         row_number() OVER (PARTITION BY filter_id ORDER BY count(*) FILTER (WHERE accident) DESC, sub_agency) AS r
  FROM matches WHERE sub_agency IS NOT NULL GROUP BY filter_id, sub_agency) WHERE r <= 15
