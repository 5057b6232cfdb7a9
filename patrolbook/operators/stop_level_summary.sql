-- Charges of each stop and whether any had an accident, injury or fatality.
SELECT seq_id, CAST(count(*) AS BIGINT) AS charges, bool_or(accident) AS accident,
       bool_or(personal_injury) AS injury, bool_or(fatal) AS fatality
FROM cleaned WHERE seq_id IS NOT NULL GROUP BY seq_id
