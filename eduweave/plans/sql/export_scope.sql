-- One report-ready row per estimate with codes and labels.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT e.survey_id, e.country_iso3 AS country_code, s.country_name, s.survey_name, s.survey_type,
       e.survey_year AS year, m.code AS indicator_code, m.label AS indicator_label,
       CASE e."group" WHEN 'total' THEN 'Total' WHEN 'sex' THEN 'Sex' WHEN 'urban' THEN 'Location'
            WHEN 'wealth' THEN 'Wealth' WHEN 'ethnicity' THEN 'Ethnicity' ELSE e."group" END AS subgroup_type,
       CASE e."group" || '|' || e.group_value
            WHEN 'total|total' THEN 'Total' WHEN 'sex|male' THEN 'Male' WHEN 'sex|female' THEN 'Female'
            WHEN 'urban|urban' THEN 'Urban' WHEN 'urban|rural' THEN 'Rural'
            WHEN 'wealth|q1' THEN 'Quintile 1 (poorest)' WHEN 'wealth|q2' THEN 'Quintile 2'
            WHEN 'wealth|q3' THEN 'Quintile 3' WHEN 'wealth|q4' THEN 'Quintile 4'
            WHEN 'wealth|q5' THEN 'Quintile 5 (richest)' ELSE e.group_value END AS subgroup_value,
       round_even(e.estimate * 100 * 10000, 0) / 10000 AS value, e.n_unweighted,
       '2026-01-01' AS generated_date, '1.0.0' AS tool_version
FROM estimates e JOIN surveys s ON s.survey_id = e.survey_id
JOIN (VALUES ('oosr', 'primary', 'OOSR.PRIM', 'Out-of-school rate, primary'),
             ('oosr', 'lower_secondary', 'OOSR.LOWSEC', 'Out-of-school rate, lower secondary'),
             ('oosr', 'upper_secondary', 'OOSR.UPSEC', 'Out-of-school rate, upper secondary'),
             ('attendance', 'primary', 'ATT.PRIM', 'Attendance rate, primary'),
             ('attendance', 'lower_secondary', 'ATT.LOWSEC', 'Attendance rate, lower secondary'),
             ('attendance', 'upper_secondary', 'ATT.UPSEC', 'Attendance rate, upper secondary'),
             ('completion', 'primary', 'COMP.PRIM', 'Completion rate, primary'),
             ('completion', 'lower_secondary', 'COMP.LOWSEC', 'Completion rate, lower secondary'),
             ('completion', 'upper_secondary', 'COMP.UPSEC', 'Completion rate, upper secondary'),
             ('literacy', 'youth_15_24', 'LIT.YOUTH', 'Literacy rate, youth (15-24)'),
             ('literacy', 'adult_15plus', 'LIT.ADULT', 'Literacy rate, adults (15+)'),
             ('repetition', 'primary', 'REP.PRIM', 'Repetition rate (proxy), primary'))
     AS m(indicator, level, code, label) ON m.indicator = e.indicator AND m.level = e.level
