-- Share of persons per source with a household quintile.
WITH
--include _survey_persons
done AS (SELECT 1)
SELECT p.source_file, count(h.wealth_q) AS n_matched, count(*) AS n_persons,
       count(h.wealth_q) / count(*) AS match_rate
FROM person_records p LEFT JOIN hh_quintile h
  ON h.source_file = replace(p.source_file, 'person', 'hhold') AND h.uqnr = p.uqnr
GROUP BY p.source_file
