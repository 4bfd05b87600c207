-- Estimates that moved more than 0.2 since the latest earlier year.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
, hist AS (SELECT DISTINCT survey_id, country_iso3, survey_year, indicator, level, "group", group_value, estimate
             FROM estimate_history WHERE estimate IS NOT NULL),
matched AS (
    SELECT e.*, (SELECT h.estimate FROM hist h
                 WHERE h.country_iso3 = e.country_iso3 AND h.indicator = e.indicator AND h.level = e.level
                   AND h."group" = e."group" AND h.group_value = e.group_value AND h.survey_year < e.survey_year
                 ORDER BY h.survey_year DESC, h.survey_id DESC LIMIT 1) AS prev
    FROM estimates e)
SELECT survey_id, country_iso3, survey_year, indicator, level, "group", group_value, estimate,
       'TEMPORAL' AS flag_code, 'YoY change ' || printf('%.3f', abs(estimate - prev)) || ' > 0.2' AS flag_message,
       'WARNING' AS severity
FROM matched WHERE prev IS NOT NULL AND abs(estimate - prev) > 0.2
