-- Raw rows, distinct records, repeats, repeats within a file and re-exports.
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(distinct_records AS BIGINT) AS distinct_records,
       CAST(raw_rows - distinct_records AS BIGINT) AS duplicates_dropped,
       CAST(raw_rows - delivered AS BIGINT) AS repeated_in_file,
       CAST(delivered - distinct_records AS BIGINT) AS reexported
FROM (SELECT (SELECT count(*) FROM raw_all) AS raw_rows,
             (SELECT count(*) FROM raw) AS distinct_records,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_all)) AS delivered)
