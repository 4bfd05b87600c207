-- Attendance at ages 6-11 in total and by subgroup, unsuppressed.
WITH
--include _survey_persons
done AS (SELECT 1),
primary_universe AS (
    SELECT survey_id, _weight, _sex, _urban, _wealth, _ethnicity, _attending AS y FROM persons
    WHERE _age BETWEEN 6 AND 11 AND _attending IS NOT NULL AND _weight IS NOT NULL),
primary_cells AS (
    SELECT survey_id, 'total' AS grp, 'total' AS group_value, count(*) AS n,
           sum(CASE WHEN _weight > 0 THEN _weight * y END) AS num, sum(CASE WHEN _weight > 0 THEN _weight END) AS den
    FROM primary_universe GROUP BY survey_id
    UNION ALL SELECT survey_id, 'sex', CASE _sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE CAST(_sex AS VARCHAR) END,
           count(*), sum(CASE WHEN _weight > 0 THEN _weight * y END), sum(CASE WHEN _weight > 0 THEN _weight END)
    FROM primary_universe WHERE _sex IS NOT NULL GROUP BY survey_id, _sex
    UNION ALL SELECT survey_id, 'urban', CASE _urban WHEN 1 THEN 'urban' WHEN 0 THEN 'rural' END,
           count(*), sum(CASE WHEN _weight > 0 THEN _weight * y END), sum(CASE WHEN _weight > 0 THEN _weight END)
    FROM primary_universe WHERE _urban IS NOT NULL GROUP BY survey_id, _urban
    UNION ALL SELECT survey_id, 'wealth', 'q' || CAST(_wealth AS VARCHAR),
           count(*), sum(CASE WHEN _weight > 0 THEN _weight * y END), sum(CASE WHEN _weight > 0 THEN _weight END)
    FROM primary_universe WHERE _wealth IS NOT NULL GROUP BY survey_id, _wealth
    UNION ALL SELECT survey_id, 'ethnicity', _ethnicity,
           count(*), sum(CASE WHEN _weight > 0 THEN _weight * y END), sum(CASE WHEN _weight > 0 THEN _weight END)
    FROM primary_universe WHERE _ethnicity IS NOT NULL GROUP BY survey_id, _ethnicity)
SELECT survey_id, grp AS "group", group_value, CASE WHEN den > 0 THEN num / den END AS estimate, n AS n_unweighted FROM primary_cells
