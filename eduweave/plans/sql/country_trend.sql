-- Total estimates per country and year from history and the current run.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
, both_sources AS (
    SELECT DISTINCT country_iso3, indicator, level, survey_year, survey_id, estimate, 'history' AS source
    FROM estimate_history WHERE "group" = 'total' AND estimate IS NOT NULL
    UNION ALL SELECT country_iso3, indicator, level, survey_year, survey_id, estimate, 'current'
    FROM estimates WHERE "group" = 'total'),
picked AS (
    SELECT * FROM both_sources
    QUALIFY row_number() OVER (PARTITION BY country_iso3, indicator, level, survey_year
                               ORDER BY survey_id DESC, CASE WHEN source = 'current' THEN 0 ELSE 1 END) = 1)
SELECT country_iso3, indicator, level, survey_year, survey_id, source, estimate,
       estimate - lag(estimate) OVER (PARTITION BY country_iso3, indicator, level ORDER BY survey_year) AS change
FROM picked
