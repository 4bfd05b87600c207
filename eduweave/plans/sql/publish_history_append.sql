-- History with this run's estimates upserted.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
, old AS (SELECT DISTINCT * FROM estimate_history)
SELECT o.* FROM old o WHERE NOT EXISTS (
    SELECT 1 FROM estimates e WHERE e.survey_id = o.survey_id AND e.indicator = o.indicator AND e.level = o.level
      AND e."group" = o."group" AND e.group_value = o.group_value)
UNION ALL SELECT * FROM estimates
