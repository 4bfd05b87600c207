-- Assets owned per household row.
WITH
--include _survey_persons
done AS (SELECT 1)
SELECT source_file, uqnr, CAST(score AS INTEGER) AS asset_score FROM hh_scored
