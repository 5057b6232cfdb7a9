-- Earliest and latest stop date.
SELECT min(date_of_stop) AS min_date, max(date_of_stop) AS max_date FROM cleaned
