-- Fifteen cleaned columns with most nulls.
SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM (
  UNPIVOT (SELECT <<null_counts>> FROM cleaned) ON COLUMNS(*) INTO NAME column_name VALUE nulls
) ORDER BY nulls DESC, column_name LIMIT 15
