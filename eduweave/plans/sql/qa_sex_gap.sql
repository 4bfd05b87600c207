-- Male-female gaps above 0.25.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT m.survey_id, m.country_iso3, m.survey_year, m.indicator, m.level, 'sex' AS "group", 'male_vs_female' AS group_value,
       m.estimate - f.estimate AS estimate, 'SEX_GAP' AS flag_code,
       'Gap ' || printf('%.3f', abs(m.estimate - f.estimate)) || ' > 0.25' AS flag_message, 'WARNING' AS severity
FROM estimates m JOIN estimates f ON m.survey_id = f.survey_id AND m.indicator = f.indicator AND m.level = f.level
WHERE m."group" = 'sex' AND m.group_value = 'male' AND f."group" = 'sex' AND f.group_value = 'female'
  AND abs(m.estimate - f.estimate) > 0.25
