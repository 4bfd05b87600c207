-- Text-layout cells as numbers.
WITH n AS (
    SELECT resp_id,
        CASE WHEN isnan(TRY_CAST(trim(age) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(age) AS DOUBLE) END AS age,
        CASE WHEN isnan(TRY_CAST(trim(wgt) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(wgt) AS DOUBLE) END AS wgt,
        CASE WHEN isnan(TRY_CAST(trim(grade) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(grade) AS DOUBLE) END AS grade,
        CASE WHEN isnan(TRY_CAST(trim(edlevel) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(edlevel) AS DOUBLE) END AS edlevel
    FROM roster_responses)
SELECT resp_id,
       CASE WHEN age = floor(age) AND age BETWEEN -32768 AND 32767 THEN CAST(age AS SMALLINT) END AS age,
       wgt AS weight,
       CASE WHEN grade = floor(grade) AND grade BETWEEN -32768 AND 32767 THEN CAST(grade AS SMALLINT) END AS grade,
       CASE WHEN edlevel = floor(edlevel) AND edlevel BETWEEN -128 AND 127 THEN CAST(edlevel AS TINYINT) END AS edlevel
FROM n
