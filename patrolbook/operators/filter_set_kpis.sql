-- Headline figures over each filter set's rows.
-- Continues the statement of filter_set_matches.sql.
, busiest AS (
  SELECT filter_id, sub_agency FROM (
    SELECT filter_id, sub_agency, row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, sub_agency) AS r
    FROM matches WHERE sub_agency IS NOT NULL GROUP BY filter_id, sub_agency) WHERE r = 1
), totals AS (
  SELECT filter_id, count(*) AS n, count(*) FILTER (WHERE accident) AS a, count(*) FILTER (WHERE fatal) AS f,
         count(*) FILTER (WHERE personal_injury) AS i, count(*) FILTER (WHERE alcohol) AS al
  FROM matches GROUP BY filter_id
)
SELECT fs.filter_id, CAST(coalesce(n, 0) AS BIGINT) AS total, CAST(coalesce(a, 0) AS BIGINT) AS accidents,
       CAST(coalesce(f, 0) AS BIGINT) AS fatalities, CAST(coalesce(i, 0) AS BIGINT) AS injuries,
       CAST(coalesce(al, 0) AS BIGINT) AS alcohol_cases, coalesce(b.sub_agency, 'N/A') AS busiest_sub_agency
FROM filter_sets fs LEFT JOIN totals t USING (filter_id) LEFT JOIN busiest b USING (filter_id)
