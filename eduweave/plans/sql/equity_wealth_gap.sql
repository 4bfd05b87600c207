-- Poorest-richest gaps of at least five points.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT a.survey_id, a.indicator, a.level, a.estimate AS q1, b.estimate AS q5,
       abs(a.estimate - b.estimate) * 100 AS gap_points,
       CASE WHEN a.estimate > b.estimate THEN 'higher' ELSE 'lower' END AS direction
FROM estimates a JOIN estimates b ON a.survey_id = b.survey_id AND a.indicator = b.indicator AND a.level = b.level
WHERE a."group" = 'wealth' AND a.group_value = 'q1' AND b."group" = 'wealth' AND b.group_value = 'q5'
  AND abs(a.estimate - b.estimate) * 100 >= 5
