-- Published estimates of every valid survey (needs _survey_persons first):
-- CTEs ending with "estimates", the long estimates table.
specs AS (
    SELECT survey_id, ind AS indicator, lvl AS level, age_min, age_max, min_grade FROM (
        SELECT survey_id, inds, 'oosr' AS ind, 'primary' AS lvl, p0 AS age_min, p1 AS age_max, NULL::INTEGER AS min_grade FROM surveys
        UNION ALL SELECT survey_id, inds, 'oosr', 'lower_secondary', l0, l1, NULL FROM surveys
        UNION ALL SELECT survey_id, inds, 'oosr', 'upper_secondary', u0, u1, NULL FROM surveys
        UNION ALL SELECT survey_id, inds, 'attendance', 'primary', p0, p1, NULL FROM surveys
        UNION ALL SELECT survey_id, inds, 'attendance', 'lower_secondary', l0, l1, NULL FROM surveys
        UNION ALL SELECT survey_id, inds, 'attendance', 'upper_secondary', u0, u1, NULL FROM surveys
        UNION ALL SELECT survey_id, inds, 'completion', 'primary', p1 + 3, p1 + 5, p1 - p0 + 1 FROM surveys
        UNION ALL SELECT survey_id, inds, 'completion', 'lower_secondary', l1 + 3, l1 + 5, (p1 - p0 + 1) + (l1 - l0 + 1) FROM surveys
        UNION ALL SELECT survey_id, inds, 'completion', 'upper_secondary', u1 + 3, u1 + 5, (p1 - p0 + 1) + (l1 - l0 + 1) + (u1 - u0 + 1) FROM surveys
        UNION ALL SELECT survey_id, inds, 'literacy', 'youth_15_24', 15, 24, NULL FROM surveys
        UNION ALL SELECT survey_id, inds, 'literacy', 'adult_15plus', 15, 99, NULL FROM surveys
        UNION ALL SELECT survey_id, inds, 'repetition', 'primary', p0, p1, NULL FROM surveys
    ) WHERE list_contains(inds, ind)
),
universe AS (
    SELECT sp.indicator, sp.level, p.survey_id, p._weight, p._sex, p._urban, p._wealth, p._ethnicity,
        CASE sp.indicator
            WHEN 'oosr' THEN 1 - p._attending
            WHEN 'attendance' THEN p._attending
            WHEN 'completion' THEN CASE WHEN p._highest_grade >= sp.min_grade THEN 1 ELSE 0 END
            WHEN 'literacy' THEN p._literate
            WHEN 'repetition' THEN CASE WHEN p._highest_grade < p._age - sp.age_min THEN 1 ELSE 0 END
        END AS y
    FROM persons p JOIN specs sp ON sp.survey_id = p.survey_id AND p._age BETWEEN sp.age_min AND sp.age_max
    WHERE p._weight IS NOT NULL
      AND CASE sp.indicator
            WHEN 'oosr' THEN p._attending IS NOT NULL
            WHEN 'attendance' THEN p._attending IS NOT NULL
            WHEN 'completion' THEN p._highest_grade IS NOT NULL
            WHEN 'literacy' THEN p._literate IS NOT NULL
            WHEN 'repetition' THEN p._attending = 1 AND p._highest_grade IS NOT NULL
          END
),
cell_sums AS (
    SELECT survey_id, indicator, level, 'total' AS grp, 'total' AS group_value, count(*) AS n,
           sum(CASE WHEN _weight > 0 THEN _weight * y END) AS num, sum(CASE WHEN _weight > 0 THEN _weight END) AS den
    FROM universe GROUP BY survey_id, indicator, level
    UNION ALL
    SELECT survey_id, indicator, level, 'sex',
           CASE _sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE CAST(_sex AS VARCHAR) END, count(*),
           sum(CASE WHEN _weight > 0 THEN _weight * y END), sum(CASE WHEN _weight > 0 THEN _weight END)
    FROM universe WHERE _sex IS NOT NULL GROUP BY survey_id, indicator, level, _sex
    UNION ALL
    SELECT survey_id, indicator, level, 'urban',
           CASE _urban WHEN 1 THEN 'urban' WHEN 0 THEN 'rural' ELSE CAST(_urban AS VARCHAR) END, count(*),
           sum(CASE WHEN _weight > 0 THEN _weight * y END), sum(CASE WHEN _weight > 0 THEN _weight END)
    FROM universe WHERE _urban IS NOT NULL GROUP BY survey_id, indicator, level, _urban
    UNION ALL
    SELECT survey_id, indicator, level, 'wealth', 'q' || CAST(_wealth AS VARCHAR), count(*),
           sum(CASE WHEN _weight > 0 THEN _weight * y END), sum(CASE WHEN _weight > 0 THEN _weight END)
    FROM universe WHERE _wealth IS NOT NULL GROUP BY survey_id, indicator, level, _wealth
    UNION ALL
    SELECT survey_id, indicator, level, 'ethnicity', _ethnicity, count(*),
           sum(CASE WHEN _weight > 0 THEN _weight * y END), sum(CASE WHEN _weight > 0 THEN _weight END)
    FROM universe WHERE _ethnicity IS NOT NULL GROUP BY survey_id, indicator, level, _ethnicity
),
totals AS (
    SELECT survey_id, indicator, level, n AS universe_n FROM cell_sums WHERE grp = 'total'
),
estimates AS (
    SELECT c.survey_id, s.country_iso3, s.survey_year, c.indicator, c.level, c.grp AS "group", c.group_value,
           round_even(c.num / c.den * 10000, 0) / 10000 AS estimate, c.n AS n_unweighted
    FROM cell_sums c
    JOIN totals t ON t.survey_id = c.survey_id AND t.indicator = c.indicator AND t.level = c.level
    JOIN surveys s ON s.survey_id = c.survey_id
    WHERE t.universe_n >= 10 AND (c.grp = 'total' OR c.n >= 5) AND c.den > 0
),
