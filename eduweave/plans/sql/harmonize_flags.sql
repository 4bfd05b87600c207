-- Attendance, literacy, urban and disability flags per person row.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT survey_id, person_key, CAST(_attending AS TINYINT) AS _attending, CAST(_literate AS TINYINT) AS _literate, CAST(_urban AS TINYINT) AS _urban, CAST(_disability AS TINYINT) AS _disability FROM persons
