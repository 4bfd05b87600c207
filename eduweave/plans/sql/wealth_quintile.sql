-- Unweighted asset-score quintiles within each source.
WITH
--include _survey_persons
done AS (SELECT 1)
SELECT source_file, uqnr, CAST(score AS INTEGER) AS asset_score,
       CAST(1 + (CASE WHEN r > floor(1 * (n - 1) / 5.0) THEN 1 ELSE 0 END)
              + (CASE WHEN r > floor(2 * (n - 1) / 5.0) THEN 1 ELSE 0 END)
              + (CASE WHEN r > floor(3 * (n - 1) / 5.0) THEN 1 ELSE 0 END)
              + (CASE WHEN r > floor(4 * (n - 1) / 5.0) THEN 1 ELSE 0 END) AS INTEGER) AS wealth_q
FROM (SELECT source_file, uqnr, score, rank() OVER (PARTITION BY source_file ORDER BY score) - 1 AS r,
             count(*) OVER (PARTITION BY source_file) AS n FROM hh_scored)
