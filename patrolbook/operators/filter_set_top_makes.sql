-- Fifteen most common makes for each filter set.
-- Continues the statement of filter_set_matches.sql.
SELECT filter_id, make, total FROM (
  SELECT filter_id, make, CAST(count(*) AS BIGINT) AS total,
         row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, make) AS r
  FROM matches WHERE make IS NOT NULL GROUP BY filter_id, make) WHERE r <= 15
