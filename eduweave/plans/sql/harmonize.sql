-- The canonical person table.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT survey_id, person_key, _age, CAST(_sex AS TINYINT) AS _sex, _weight, _strata, _psu,
       CAST(_attending AS TINYINT) AS _attending, _highest_grade, _highest_level, CAST(_literate AS TINYINT) AS _literate,
       CAST(_urban AS TINYINT) AS _urban, _wealth, _ethnicity, CAST(_disability AS TINYINT) AS _disability
FROM persons
