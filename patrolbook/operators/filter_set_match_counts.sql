-- Rows each filter set selects and its page count.
-- Continues the statement of filter_set_matches.sql.
SELECT f.filter_id, CAST(coalesce(m.n, 0) AS BIGINT) AS matched_rows,
       CAST(greatest(1, ceil(coalesce(m.n, 0) / f.page_size)) AS INTEGER) AS page_count
FROM filter_sets f LEFT JOIN (SELECT filter_id, count(*) AS n FROM matches GROUP BY 1) m USING (filter_id)
