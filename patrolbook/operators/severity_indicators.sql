-- True counts of seven severity flags, largest first.
SELECT indicator, CAST(total AS BIGINT) AS total FROM (
  SELECT 'accident' AS indicator, count(*) FILTER (WHERE accident) AS total FROM cleaned
  UNION ALL SELECT 'personal_injury', count(*) FILTER (WHERE personal_injury) FROM cleaned
  UNION ALL SELECT 'property_damage', count(*) FILTER (WHERE property_damage) FROM cleaned
  UNION ALL SELECT 'fatal', count(*) FILTER (WHERE fatal) FROM cleaned
  UNION ALL SELECT 'alcohol', count(*) FILTER (WHERE alcohol) FROM cleaned
  UNION ALL SELECT 'belts', count(*) FILTER (WHERE belts) FROM cleaned
  UNION ALL SELECT 'hazmat', count(*) FILTER (WHERE hazmat) FROM cleaned
) ORDER BY total DESC, indicator
