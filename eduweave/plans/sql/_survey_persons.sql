-- Canonical persons of every valid survey, stated row by row for DuckDB.
-- Shared fragment: a list of CTEs ending with "persons" (survey_id, rid and
-- the canonical columns) and "surveys" (valid catalog rows).
catalog_cells AS (
    SELECT line_no,
        upper(nullif(regexp_replace(country_iso3, '^\s+|\s+$', '', 'g'), '')) AS country_iso3,
        nullif(regexp_replace(country_name, '^\s+|\s+$', '', 'g'), '') AS country_name,
        nullif(regexp_replace(survey_year, '^\s+|\s+$', '', 'g'), '') AS year_txt,
        nullif(regexp_replace(survey_name, '^\s+|\s+$', '', 'g'), '') AS survey_name,
        nullif(regexp_replace(survey_type, '^\s+|\s+$', '', 'g'), '') AS survey_type,
        nullif(regexp_replace(file_path, '^\s+|\s+$', '', 'g'), '') AS file_path,
        nullif(regexp_replace(file_format, '^\s+|\s+$', '', 'g'), '') AS file_format,
        nullif(regexp_replace(weight_var, '^\s+|\s+$', '', 'g'), '') AS weight_var,
        nullif(regexp_replace(strata_var, '^\s+|\s+$', '', 'g'), '') AS strata_var,
        nullif(regexp_replace(psu_var, '^\s+|\s+$', '', 'g'), '') AS psu_var,
        nullif(regexp_replace(age_var, '^\s+|\s+$', '', 'g'), '') AS age_var,
        nullif(regexp_replace(sex_var, '^\s+|\s+$', '', 'g'), '') AS sex_var,
        nullif(regexp_replace(school_attendance_var, '^\s+|\s+$', '', 'g'), '') AS school_attendance_var,
        nullif(regexp_replace(school_attendance_value_yes, '^\s+|\s+$', '', 'g'), '') AS att_yes_txt,
        nullif(regexp_replace(highest_grade_var, '^\s+|\s+$', '', 'g'), '') AS highest_grade_var,
        nullif(regexp_replace(highest_level_var, '^\s+|\s+$', '', 'g'), '') AS highest_level_var,
        nullif(regexp_replace(literacy_var, '^\s+|\s+$', '', 'g'), '') AS literacy_var,
        nullif(regexp_replace(literacy_value_literate, '^\s+|\s+$', '', 'g'), '') AS lit_code_txt,
        nullif(regexp_replace(urban_rural_var, '^\s+|\s+$', '', 'g'), '') AS urban_rural_var,
        nullif(regexp_replace(urban_value, '^\s+|\s+$', '', 'g'), '') AS urban_code_txt,
        nullif(regexp_replace(wealth_quintile_var, '^\s+|\s+$', '', 'g'), '') AS wealth_quintile_var,
        nullif(regexp_replace(ethnicity_var, '^\s+|\s+$', '', 'g'), '') AS ethnicity_var,
        nullif(regexp_replace(disability_var, '^\s+|\s+$', '', 'g'), '') AS disability_var,
        nullif(regexp_replace(age_primary_min, '^\s+|\s+$', '', 'g'), '') AS p0_txt,
        nullif(regexp_replace(age_primary_max, '^\s+|\s+$', '', 'g'), '') AS p1_txt,
        nullif(regexp_replace(age_lower_secondary_min, '^\s+|\s+$', '', 'g'), '') AS l0_txt,
        nullif(regexp_replace(age_lower_secondary_max, '^\s+|\s+$', '', 'g'), '') AS l1_txt,
        nullif(regexp_replace(age_upper_secondary_min, '^\s+|\s+$', '', 'g'), '') AS u0_txt,
        nullif(regexp_replace(age_upper_secondary_max, '^\s+|\s+$', '', 'g'), '') AS u1_txt,
        list_filter(list_transform(string_split(coalesce(indicators, ''), ','),
                                   lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS inds,
        coalesce(notes, '') AS notes
    FROM survey_catalog
    WHERE NOT coalesce(starts_with(regexp_replace(country_iso3, '^\s+', '', 'g'), '#'), false)
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(year_txt, '[+-]?[0-9]+') THEN TRY_CAST(year_txt AS INTEGER) END AS survey_year,
        CASE WHEN att_yes_txt IS NULL THEN 1 WHEN regexp_full_match(att_yes_txt, '[+-]?[0-9]+') THEN TRY_CAST(att_yes_txt AS INTEGER) END AS att_yes,
        CASE WHEN regexp_full_match(lit_code_txt, '[+-]?[0-9]+') THEN TRY_CAST(lit_code_txt AS INTEGER) END AS lit_code,
        CASE WHEN regexp_full_match(urban_code_txt, '[+-]?[0-9]+') THEN TRY_CAST(urban_code_txt AS INTEGER) END AS urban_code,
        CASE WHEN p0_txt IS NULL THEN 6 WHEN regexp_full_match(p0_txt, '[+-]?[0-9]+') THEN TRY_CAST(p0_txt AS INTEGER) END AS p0,
        CASE WHEN p1_txt IS NULL THEN 11 WHEN regexp_full_match(p1_txt, '[+-]?[0-9]+') THEN TRY_CAST(p1_txt AS INTEGER) END AS p1,
        CASE WHEN l0_txt IS NULL THEN 12 WHEN regexp_full_match(l0_txt, '[+-]?[0-9]+') THEN TRY_CAST(l0_txt AS INTEGER) END AS l0,
        CASE WHEN l1_txt IS NULL THEN 14 WHEN regexp_full_match(l1_txt, '[+-]?[0-9]+') THEN TRY_CAST(l1_txt AS INTEGER) END AS l1,
        CASE WHEN u0_txt IS NULL THEN 15 WHEN regexp_full_match(u0_txt, '[+-]?[0-9]+') THEN TRY_CAST(u0_txt AS INTEGER) END AS u0,
        CASE WHEN u1_txt IS NULL THEN 17 WHEN regexp_full_match(u1_txt, '[+-]?[0-9]+') THEN TRY_CAST(u1_txt AS INTEGER) END AS u1,
        lower(replace(file_format, '.', '')) AS fmt
    FROM catalog_cells
    WHERE coalesce(country_iso3, country_name, year_txt, survey_name, survey_type, file_path, file_format,
                   weight_var, strata_var, psu_var, age_var, sex_var, school_attendance_var, att_yes_txt,
                   highest_grade_var, highest_level_var, literacy_var, lit_code_txt, urban_rural_var,
                   urban_code_txt, wealth_quintile_var, ethnicity_var, disability_var, p0_txt, p1_txt,
                   l0_txt, l1_txt, u0_txt, u1_txt) IS NOT NULL
       OR len(inds) > 0 OR notes <> ''
),
ids AS (
    SELECT *, country_iso3 || '_' || CAST(survey_year AS VARCHAR) || '_' || survey_name AS survey_id FROM typed
),
surveys AS (
    SELECT * FROM ids i
    WHERE country_iso3 IS NOT NULL AND country_name IS NOT NULL AND year_txt IS NOT NULL
      AND survey_name IS NOT NULL AND survey_type IS NOT NULL AND file_path IS NOT NULL
      AND file_format IS NOT NULL AND weight_var IS NOT NULL AND age_var IS NOT NULL
      AND sex_var IS NOT NULL AND school_attendance_var IS NOT NULL
      AND survey_year IS NOT NULL AND att_yes IS NOT NULL
      AND (lit_code_txt IS NULL OR lit_code IS NOT NULL) AND (urban_code_txt IS NULL OR urban_code IS NOT NULL)
      AND p0 IS NOT NULL AND p1 IS NOT NULL AND l0 IS NOT NULL AND l1 IS NOT NULL AND u0 IS NOT NULL AND u1 IS NOT NULL
      AND length(country_iso3) = 3
      AND fmt IN ('dta', 'sav', 'csv', 'parquet')
      AND len(list_filter(inds, lambda x: x NOT IN ('oosr', 'attendance', 'completion', 'literacy', 'repetition'))) = 0
      AND NOT (list_contains(inds, 'literacy') AND (literacy_var IS NULL OR lit_code IS NULL))
      AND (SELECT count(*) FROM ids j WHERE j.survey_id = i.survey_id) = 1
),
hh_scored AS (
    SELECT source_file, uqnr,
        (CASE WHEN hwl_assets_tv = 1 THEN 1 ELSE 0 END) + (CASE WHEN hwl_assets_fridge = 1 THEN 1 ELSE 0 END)
        + (CASE WHEN hwl_assets_estove = 1 THEN 1 ELSE 0 END) + (CASE WHEN hwl_assets_washm = 1 THEN 1 ELSE 0 END)
        + (CASE WHEN hwl_assets_comp = 1 THEN 1 ELSE 0 END) + (CASE WHEN hwl_assets_ac = 1 THEN 1 ELSE 0 END)
        + (CASE WHEN hwl_assets_microw = 1 THEN 1 ELSE 0 END) + (CASE WHEN hwl_assets_geyser = 1 THEN 1 ELSE 0 END)
        + (CASE WHEN hwl_assets_paytv = 1 THEN 1 ELSE 0 END) + (CASE WHEN hwl_assets_vac = 1 THEN 1 ELSE 0 END)
        + (CASE WHEN hwl_assets_dishw = 1 THEN 1 ELSE 0 END) + (CASE WHEN hwl_assets_freezer = 1 THEN 1 ELSE 0 END)
        AS score
    FROM household_records
),
hh_ranked AS (
    SELECT source_file, uqnr,
        rank() OVER (PARTITION BY source_file ORDER BY score) - 1 AS r,
        count(*) OVER (PARTITION BY source_file) AS n
    FROM hh_scored
),
hh_quintile AS (
    SELECT source_file, uqnr,
        min(1 + (CASE WHEN r > floor(1 * (n - 1) / 5.0) THEN 1 ELSE 0 END)
              + (CASE WHEN r > floor(2 * (n - 1) / 5.0) THEN 1 ELSE 0 END)
              + (CASE WHEN r > floor(3 * (n - 1) / 5.0) THEN 1 ELSE 0 END)
              + (CASE WHEN r > floor(4 * (n - 1) / 5.0) THEN 1 ELSE 0 END)) AS wealth_q
    FROM hh_ranked GROUP BY source_file, uqnr
),
coded_rows AS (
    SELECT row_number() OVER () AS rid, p.*,
        CASE WHEN lower(s.survey_name) LIKE '%ghs%' THEN 1 ELSE 0 END AS is_ghs
    FROM person_records p JOIN surveys s ON p.source_file = s.file_path AND s.fmt IN ('dta', 'parquet')
    WHERE lower(s.survey_name) NOT LIKE '%mics%'
),
coded_text AS (
    SELECT c.rid, c.source_file,
        CAST(c.person_uid AS VARCHAR) AS person_uid, CAST(c.uqnr AS VARCHAR) AS uqnr,
        CAST(c.personnr AS VARCHAR) AS personnr, CAST(c.age AS VARCHAR) AS age, CAST(c.sex AS VARCHAR) AS sex,
        CAST(c.edu_attend AS VARCHAR) AS edu_attend, CAST(c.education AS VARCHAR) AS education,
        CAST(c.edu_grde AS VARCHAR) AS edu_grde, CAST(c.population AS VARCHAR) AS population,
        CAST(c.geotype AS VARCHAR) AS geotype, c.stratum AS stratum, CAST(c.psu AS VARCHAR) AS psu,
        CAST(c.person_wgt AS VARCHAR) AS person_wgt, CAST(c.lit_read AS VARCHAR) AS lit_read,
        CAST(c.disab AS VARCHAR) AS disab, CAST(c.received_at AS VARCHAR) AS received_at,
        CASE WHEN c.is_ghs = 1 THEN CAST(CASE WHEN c.edu_attend = 1 THEN 1 WHEN c.edu_attend IN (2, 3) THEN 0 END AS VARCHAR) END AS attend_recode,
        CASE WHEN c.is_ghs = 1 THEN CAST(CASE WHEN c.education BETWEEN 0 AND 12 THEN c.education WHEN c.education BETWEEN 13 AND 29 THEN 12 END AS VARCHAR) END AS grade_recode,
        CASE WHEN c.is_ghs = 1 THEN CAST(CASE WHEN c.geotype IS NULL THEN NULL WHEN c.geotype = 1 THEN 1 ELSE 0 END AS VARCHAR) END AS urban_recode,
        CASE WHEN c.is_ghs = 1 THEN CAST(c.disab AS VARCHAR) END AS disability_recode,
        CASE WHEN c.is_ghs = 1 THEN CAST(h.wealth_q AS VARCHAR) END AS wealth_q
    FROM coded_rows c
    LEFT JOIN hh_quintile h ON h.source_file = replace(c.source_file, 'person', 'hhold') AND h.uqnr = c.uqnr AND c.is_ghs = 1
),
text_rows AS (
    SELECT row_number() OVER () + 1000000000000 AS rid, r.*
    FROM roster_responses r JOIN surveys s ON r.source_file = s.file_path AND s.fmt = 'csv'
    WHERE lower(s.survey_name) NOT LIKE '%mics%'
),
text_text AS (
    SELECT rid, source_file, CAST(resp_id AS VARCHAR) AS resp_id, hh_id, line_no, wgt, age, sex, attend,
        grade, edlevel, literacy, urbrur, windex5, ethnic, strata, psu, CAST(received_at AS VARCHAR) AS received_at
    FROM text_rows
),
coded_long AS (UNPIVOT coded_text ON COLUMNS(* EXCLUDE (rid, source_file)) INTO NAME col VALUE val),
text_long AS (UNPIVOT text_text ON COLUMNS(* EXCLUDE (rid, source_file)) INTO NAME col VALUE val),
layout_columns AS (
    SELECT 'coded' AS layout, column_name AS col FROM information_schema.columns
        WHERE table_name = 'person_records' AND column_name <> 'source_file'
    UNION ALL SELECT 'coded', unnest(['attend_recode', 'grade_recode', 'urban_recode', 'disability_recode', 'wealth_q'])
    UNION ALL SELECT 'text', column_name FROM information_schema.columns
        WHERE table_name = 'roster_responses' AND column_name <> 'source_file'
),
mapping AS (
    SELECT survey_id, file_path, CASE WHEN fmt = 'csv' THEN 'text' ELSE 'coded' END AS layout,
           lower(survey_name) LIKE '%ghs%' AS is_ghs, concept, lower(var) AS col
    FROM (UNPIVOT (SELECT survey_id, file_path, fmt, survey_name, weight_var, strata_var, psu_var, age_var, sex_var,
                          school_attendance_var, highest_grade_var, highest_level_var, literacy_var,
                          urban_rural_var, wealth_quintile_var, ethnicity_var, disability_var FROM surveys)
          ON weight_var, strata_var, psu_var, age_var, sex_var, school_attendance_var, highest_grade_var,
             highest_level_var, literacy_var, urban_rural_var, wealth_quintile_var, ethnicity_var, disability_var
          INTO NAME concept VALUE var)
),
present AS (
    SELECT m.* FROM mapping m JOIN layout_columns l ON l.layout = m.layout AND l.col = m.col
    WHERE m.is_ghs OR m.col NOT IN ('attend_recode', 'grade_recode', 'urban_recode', 'disability_recode', 'wealth_q')
),
ready AS (
    SELECT survey_id FROM present
    WHERE concept IN ('age_var', 'sex_var', 'weight_var', 'school_attendance_var')
    GROUP BY survey_id HAVING count(DISTINCT concept) = 4
),
all_long AS (
    SELECT rid, source_file, col, val FROM coded_long
    UNION ALL SELECT rid, source_file, col, val FROM text_long
),
keyed AS (
    SELECT rid, survey_id FROM (
        SELECT c.rid, s.survey_id FROM coded_rows c JOIN surveys s ON c.source_file = s.file_path AND s.fmt IN ('dta', 'parquet')
        UNION ALL
        SELECT t.rid, s.survey_id FROM text_rows t JOIN surveys s ON t.source_file = s.file_path AND s.fmt = 'csv')
    WHERE survey_id IN (SELECT survey_id FROM ready)
),
person_key AS (
    SELECT rid, TRY_CAST(val AS BIGINT) AS person_key FROM all_long WHERE col IN ('person_uid', 'resp_id')
),
values_long AS (
    SELECT k.survey_id, a.rid, p.concept, a.val
    FROM keyed k JOIN all_long a ON a.rid = k.rid
    JOIN present p ON p.survey_id = k.survey_id AND p.col = lower(a.col)
),
wide AS (
    SELECT k.survey_id, k.rid, pk.person_key,
        max(CASE WHEN v.concept = 'age_var' THEN v.val END) AS age_t,
        max(CASE WHEN v.concept = 'sex_var' THEN v.val END) AS sex_t,
        max(CASE WHEN v.concept = 'weight_var' THEN v.val END) AS weight_t,
        max(CASE WHEN v.concept = 'strata_var' THEN v.val END) AS strata_t,
        max(CASE WHEN v.concept = 'psu_var' THEN v.val END) AS psu_t,
        max(CASE WHEN v.concept = 'school_attendance_var' THEN v.val END) AS att_t,
        max(CASE WHEN v.concept = 'highest_grade_var' THEN v.val END) AS grade_t,
        max(CASE WHEN v.concept = 'highest_level_var' THEN v.val END) AS level_t,
        max(CASE WHEN v.concept = 'literacy_var' THEN v.val END) AS lit_t,
        max(CASE WHEN v.concept = 'urban_rural_var' THEN v.val END) AS urban_t,
        max(CASE WHEN v.concept = 'wealth_quintile_var' THEN v.val END) AS wealth_t,
        max(CASE WHEN v.concept = 'ethnicity_var' THEN v.val END) AS eth_t,
        max(CASE WHEN v.concept = 'disability_var' THEN v.val END) AS dis_t
    FROM keyed k JOIN person_key pk ON pk.rid = k.rid
    LEFT JOIN values_long v ON v.rid = k.rid AND v.survey_id = k.survey_id
    GROUP BY k.survey_id, k.rid, pk.person_key
),
numbers AS (
    SELECT w.*, s.att_yes, s.lit_code, s.urban_code,
        CASE WHEN isnan(TRY_CAST(trim(age_t) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(age_t) AS DOUBLE) END AS age_n,
        CASE WHEN isnan(TRY_CAST(trim(sex_t) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(sex_t) AS DOUBLE) END AS sex_n,
        CASE WHEN isnan(TRY_CAST(trim(weight_t) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(weight_t) AS DOUBLE) END AS weight_n,
        CASE WHEN isnan(TRY_CAST(trim(att_t) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(att_t) AS DOUBLE) END AS att_n,
        CASE WHEN isnan(TRY_CAST(trim(grade_t) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(grade_t) AS DOUBLE) END AS grade_n,
        CASE WHEN isnan(TRY_CAST(trim(lit_t) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(lit_t) AS DOUBLE) END AS lit_n,
        CASE WHEN isnan(TRY_CAST(trim(urban_t) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(urban_t) AS DOUBLE) END AS urban_n,
        CASE WHEN isnan(TRY_CAST(trim(wealth_t) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(wealth_t) AS DOUBLE) END AS wealth_n,
        CASE WHEN isnan(TRY_CAST(trim(dis_t) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(dis_t) AS DOUBLE) END AS dis_n,
        CASE WHEN isnan(TRY_CAST(trim(level_t) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(level_t) AS DOUBLE) END AS level_n
    FROM wide w JOIN surveys s ON s.survey_id = w.survey_id
),
raw_persons AS (
    SELECT survey_id, rid, person_key,
        CASE WHEN age_n = floor(age_n) AND age_n BETWEEN -32768 AND 32767 THEN CAST(age_n AS SMALLINT) END AS _age,
        CASE WHEN sex_n = floor(sex_n) AND sex_n BETWEEN -128 AND 127 THEN CAST(sex_n AS TINYINT) END AS sex_raw,
        weight_n AS _weight,
        CASE WHEN att_n IS NOT NULL THEN CASE WHEN att_n = att_yes THEN 1 ELSE 0 END END AS _attending,
        CASE WHEN grade_n = floor(grade_n) AND grade_n BETWEEN -32768 AND 32767 THEN CAST(grade_n AS SMALLINT) END AS _highest_grade,
        CASE WHEN lit_n IS NOT NULL THEN CASE WHEN lit_n = lit_code THEN 1 ELSE 0 END END AS _literate,
        CASE WHEN urban_n IS NOT NULL THEN CASE WHEN urban_n = urban_code THEN 1 ELSE 0 END END AS _urban,
        CASE WHEN wealth_n BETWEEN 1 AND 5 AND wealth_n = floor(wealth_n) THEN CAST(wealth_n AS TINYINT) END AS _wealth,
        eth_t AS _ethnicity, strata_t AS _strata, psu_t AS _psu,
        CASE WHEN level_n = floor(level_n) AND level_n BETWEEN -128 AND 127 THEN CAST(level_n AS TINYINT) END AS _highest_level,
        CASE WHEN dis_n IS NOT NULL THEN CASE WHEN dis_n = 1 THEN 1 ELSE 0 END END AS _disability
    FROM numbers
),
sex_coding AS (
    SELECT survey_id, coalesce(bool_and(sex_raw IN (0, 1)) FILTER (WHERE sex_raw IS NOT NULL), true) AS zero_one
    FROM raw_persons GROUP BY survey_id
),
persons AS (
    SELECT p.*, CASE WHEN c.zero_one THEN CASE WHEN sex_raw = 0 THEN 1 WHEN sex_raw = 1 THEN 2 END ELSE sex_raw END AS _sex
    FROM raw_persons p JOIN sex_coding c ON c.survey_id = p.survey_id
),
