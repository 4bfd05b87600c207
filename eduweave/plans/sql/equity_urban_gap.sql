-- Rural-urban gaps of at least three points.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT a.survey_id, a.indicator, a.level, a.estimate AS rural, b.estimate AS urban,
       abs(a.estimate - b.estimate) * 100 AS gap_points,
       CASE WHEN a.estimate > b.estimate THEN 'higher' ELSE 'lower' END AS direction
FROM estimates a JOIN estimates b ON a.survey_id = b.survey_id AND a.indicator = b.indicator AND a.level = b.level
WHERE a."group" = 'urban' AND a.group_value = 'rural' AND b."group" = 'urban' AND b.group_value = 'urban'
  AND abs(a.estimate - b.estimate) * 100 >= 3
