-- Out-of-school percent by level and sex.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT survey_id, level,
       CASE level WHEN 'primary' THEN 1 WHEN 'lower_secondary' THEN 2 WHEN 'upper_secondary' THEN 3 END AS level_order,
       upper(substr(group_value, 1, 1)) || substr(group_value, 2) AS sex, estimate * 100 AS percent
FROM estimates WHERE indicator = 'oosr' AND "group" = 'sex'
