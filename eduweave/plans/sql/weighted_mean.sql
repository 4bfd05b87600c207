-- Weighted attendance share per survey.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT survey_id,
       sum(CASE WHEN _attending IS NOT NULL AND _weight > 0 THEN _weight * _attending END)
         / sum(CASE WHEN _attending IS NOT NULL AND _weight > 0 THEN _weight END) AS estimate,
       count(*) FILTER (WHERE _attending IS NOT NULL AND _weight > 0) AS n_usable
FROM persons GROUP BY survey_id
