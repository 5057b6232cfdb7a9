-- Sets of charges written together at 5 stops and 0.02 % of the stops or more.
WITH RECURSIVE held AS (
  SELECT DISTINCT seq_id, charge FROM cleaned WHERE seq_id IS NOT NULL AND charge IS NOT NULL
), total AS (
  SELECT count(DISTINCT seq_id) AS n FROM held
), alone AS (
  SELECT charge, count(*) / (SELECT n FROM total) AS share FROM held GROUP BY charge
), subsets AS (
  SELECT seq_id, [charge] AS charges, charge AS last FROM held
  UNION ALL
  SELECT s.seq_id, list_append(s.charges, h.charge), h.charge FROM subsets s JOIN held h ON h.seq_id = s.seq_id AND h.charge > s.last
), counted AS (
  SELECT charges, count(*) AS stops FROM subsets WHERE len(charges) > 1 GROUP BY charges
)
SELECT c.charges, CAST(c.stops AS BIGINT) AS stops, 100 * c.stops / t.n AS share_pct,
       c.stops / t.n / (SELECT product(a.share) FROM alone a WHERE list_contains(c.charges, a.charge)) AS lift
FROM counted c, total t WHERE c.stops >= 5 AND c.stops * 5000 >= t.n
