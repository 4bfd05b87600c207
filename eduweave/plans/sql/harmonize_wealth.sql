-- Wealth quintile variable kept to 1-5, per person row.
WITH
--include _survey_persons
--include _estimates
done AS (SELECT 1)
SELECT survey_id, person_key, _wealth FROM persons
