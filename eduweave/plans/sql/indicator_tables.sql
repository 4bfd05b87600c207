-- Estimates by survey, indicator, level and subgroup.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT survey_id, indicator, level, "group", group_value, estimate, n_unweighted FROM estimates
