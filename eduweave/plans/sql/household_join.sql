-- Each person row with its household's lowest quintile.
WITH
--include _survey_persons
done AS (SELECT 1)
SELECT p.person_uid, p.source_file, p.uqnr, CAST(h.wealth_q AS INTEGER) AS wealth_q
FROM person_records p LEFT JOIN hh_quintile h
  ON h.source_file = replace(p.source_file, 'person', 'hhold') AND h.uqnr = p.uqnr
