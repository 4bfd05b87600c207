-- Completed grade from the highest-education code.
SELECT person_uid, education, CAST(CASE WHEN education BETWEEN 0 AND 12 THEN education WHEN education BETWEEN 13 AND 29 THEN 12 END AS INTEGER) AS grade_recode FROM person_records
