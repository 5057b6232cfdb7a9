-- Every cleaned record, without the surrogate key.
SELECT * FROM cleaned
