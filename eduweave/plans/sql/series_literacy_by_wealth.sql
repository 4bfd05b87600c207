-- Youth literacy percent by quintile.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT survey_id, upper(group_value) AS quintile, estimate * 100 AS percent
FROM estimates WHERE indicator = 'literacy' AND level = 'youth_15_24' AND "group" = 'wealth'
