-- Sidebar choices per filter set; each facet is narrowed by the earlier facets only.
WITH fs AS (
  SELECT filter_id, date_from, date_to,
    CASE WHEN len(sub_agencies) > 0 THEN sub_agencies END AS l0,
    CASE WHEN len(violation_types) > 0 THEN violation_types END AS l1,
    CASE WHEN len(genders) > 0 THEN genders END AS l2,
    CASE WHEN len(races) > 0 THEN races END AS l3
  FROM filter_sets
), pairs AS (
  SELECT fs.filter_id, c.sub_agency, c.violation_type, c.gender, c.race, c.make,
    (fs.date_from IS NULL OR fs.date_to IS NULL OR c.date_of_stop BETWEEN fs.date_from AND fs.date_to) AS d_ok,
    (fs.l0 IS NULL OR list_contains(fs.l0, c.sub_agency)) AS ok0,
    (fs.l1 IS NULL OR list_contains(fs.l1, c.violation_type)) AS ok1,
    (fs.l2 IS NULL OR list_contains(fs.l2, c.gender)) AS ok2,
    (fs.l3 IS NULL OR list_contains(fs.l3, c.race)) AS ok3
  FROM fs JOIN cleaned c ON TRUE
), choices AS (
  SELECT DISTINCT filter_id, 'sub_agency' AS facet, sub_agency AS value, 0 AS n FROM pairs WHERE d_ok AND sub_agency IS NOT NULL
  UNION ALL SELECT DISTINCT filter_id, 'violation_type', violation_type, 0 FROM pairs WHERE d_ok AND ok0 AND violation_type IS NOT NULL
  UNION ALL SELECT DISTINCT filter_id, 'gender', gender, 0 FROM pairs WHERE d_ok AND ok0 AND ok1 AND gender IS NOT NULL
  UNION ALL SELECT DISTINCT filter_id, 'race', race, 0 FROM pairs WHERE d_ok AND ok0 AND ok1 AND ok2 AND race IS NOT NULL
  UNION ALL SELECT filter_id, 'make', make, count(*) FROM pairs WHERE d_ok AND ok0 AND ok1 AND ok2 AND ok3 AND make IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT filter_id, facet, value,
    CAST(row_number() OVER (PARTITION BY filter_id, facet ORDER BY CASE WHEN facet = 'make' THEN -n ELSE 0 END, value) AS INTEGER) AS position
  FROM choices
)
SELECT filter_id, facet, value, position FROM ranked WHERE facet <> 'make' OR position <= 30
UNION ALL
SELECT filter_id, 'time_of_day', t.v, CAST(t.p AS INTEGER)
FROM filter_sets, (VALUES ('Morning', 1), ('Afternoon', 2), ('Evening', 3), ('Night', 4)) t(v, p)
