-- Long-form cross-tab of race by violation type.
SELECT race, violation_type, CAST(count(*) AS BIGINT) AS total
FROM cleaned WHERE race IS NOT NULL AND violation_type IS NOT NULL
GROUP BY race, violation_type
