-- Largest headline sample and estimate counts per survey.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT survey_id,
       max(CASE WHEN "group" = 'total' AND level IN ('primary', 'youth_15_24') THEN n_unweighted END) AS max_n,
       count(*) FILTER (WHERE "group" = 'total') AS n_total,
       count(*) FILTER (WHERE "group" <> 'total') AS n_disaggregated
FROM estimates GROUP BY survey_id
