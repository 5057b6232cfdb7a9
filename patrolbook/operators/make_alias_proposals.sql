-- Unknown makes with the known makes that have a spelling one typing slip away.
WITH known AS (
  SELECT upper(trim(code, :ws)) AS spelling, make AS proposed FROM make_aliases
  UNION SELECT make, make FROM make_aliases
)
SELECT m.make AS found, k.proposed, CAST(any_value(m.n) AS BIGINT) AS rows
FROM (SELECT make, count(*) AS n FROM cleaned WHERE make NOT IN (SELECT spelling FROM known) GROUP BY make) m
JOIN known k ON damerau_levenshtein(m.make, k.spelling) = 1
GROUP BY 1, 2
