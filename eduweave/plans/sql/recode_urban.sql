-- Settlement type as urban or not.
SELECT person_uid, geotype, CAST(CASE WHEN geotype IS NULL THEN NULL WHEN geotype = 1 THEN 1 ELSE 0 END AS INTEGER) AS urban_recode FROM person_records
