-- Ten sub-agencies with most rows, null kept as a group.
SELECT sub_agency, CAST(count(*) AS BIGINT) AS total_violations
FROM cleaned GROUP BY sub_agency
ORDER BY total_violations DESC, sub_agency ASC NULLS LAST LIMIT 10
