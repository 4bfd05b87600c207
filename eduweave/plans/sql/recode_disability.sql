-- Disability answer as a number.
SELECT person_uid, disab, CAST(disab AS INTEGER) AS disability_recode FROM person_records
