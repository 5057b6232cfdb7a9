-- Every (filter set, cleaned record) pair the filter selects; a building
-- block of the filter-set statements, stated as a plain predicate.
WITH fs AS (
  SELECT filter_id, page, page_size, date_from, date_to,
    CASE WHEN len(sub_agencies) > 0 THEN sub_agencies END AS l0,
    CASE WHEN len(violation_types) > 0 THEN violation_types END AS l1,
    CASE WHEN len(genders) > 0 THEN genders END AS l2,
    CASE WHEN len(races) > 0 THEN races END AS l3,
    CASE WHEN len(makes) > 0 THEN makes END AS l4,
    CASE WHEN len(times_of_day) > 0 THEN times_of_day END AS l5
  FROM filter_sets
), numbered AS (
  SELECT *, row_number() OVER () AS rid FROM cleaned
), matches AS (
  SELECT fs.filter_id, fs.page, fs.page_size, c.*
  FROM fs JOIN numbered c ON
    (fs.date_from IS NULL OR fs.date_to IS NULL OR c.date_of_stop BETWEEN fs.date_from AND fs.date_to)
    AND (fs.l0 IS NULL OR list_contains(fs.l0, c.sub_agency))
    AND (fs.l1 IS NULL OR list_contains(fs.l1, c.violation_type))
    AND (fs.l2 IS NULL OR list_contains(fs.l2, c.gender))
    AND (fs.l3 IS NULL OR list_contains(fs.l3, c.race))
    AND (fs.l4 IS NULL OR list_contains(fs.l4, c.make))
    AND (fs.l5 IS NULL OR list_contains(fs.l5, c.time_of_day))
)
