-- Total completion percent by level.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT survey_id, level,
       CASE level WHEN 'primary' THEN 1 WHEN 'lower_secondary' THEN 2 WHEN 'upper_secondary' THEN 3 END AS level_order,
       estimate * 100 AS percent
FROM estimates WHERE indicator = 'completion' AND "group" = 'total'
