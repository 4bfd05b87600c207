-- Completion totals below the next available level by more than 0.02.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
, ordered AS (
    SELECT survey_id, country_iso3, survey_year, level, estimate,
           lead(level) OVER w AS next_level, lead(estimate) OVER w AS next_est
    FROM estimates WHERE indicator = 'completion' AND "group" = 'total'
    WINDOW w AS (PARTITION BY survey_id ORDER BY CASE level WHEN 'primary' THEN 1 WHEN 'lower_secondary' THEN 2 ELSE 3 END))
SELECT survey_id, country_iso3, survey_year, 'completion' AS indicator, level || '_vs_' || next_level AS level,
       'total' AS "group", 'total' AS group_value, estimate - next_est AS estimate, 'MONOTONICITY' AS flag_code,
       level || ' < ' || next_level AS flag_message, 'WARNING' AS severity
FROM ordered WHERE next_level IS NOT NULL AND estimate < next_est - 0.02
