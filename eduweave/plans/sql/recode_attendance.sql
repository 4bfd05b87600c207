-- Attendance answer recoded to 1, 0 or missing.
SELECT person_uid, edu_attend, CAST(CASE WHEN edu_attend = 1 THEN 1 WHEN edu_attend IN (2, 3) THEN 0 END AS INTEGER) AS attend_recode FROM person_records
