-- Present raw values per column and how many cleaning turned into null.
-- A null raw value always cleans to null in these columns, so the rejected
-- values are the present ones minus the non-null cleaned ones.
WITH present AS (
  UNPIVOT (SELECT <<rejectable_present>> FROM raw) ON COLUMNS(*) INTO NAME column_name VALUE present
), kept AS (
  UNPIVOT (SELECT <<rejectable_kept>> FROM cleaned) ON COLUMNS(*) INTO NAME column_name VALUE kept
)
SELECT column_name, CAST(present AS BIGINT) AS present, CAST(present - kept AS BIGINT) AS rejected,
       CASE WHEN present > 0 THEN CAST((20000 * (present - kept) + present) // (2 * present) AS DOUBLE) / 100 END AS rejected_pct
FROM present JOIN kept USING (column_name)
