-- Attendance rates of the surveys requesting them.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT survey_id, indicator, level, "group", group_value, estimate, n_unweighted FROM estimates WHERE indicator = 'attendance'
