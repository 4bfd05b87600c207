-- Every requested indicator of every valid survey: weighted rates in total and
-- by sex, location, wealth and ethnicity, suppressed and rounded half to even.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT * FROM estimates
