-- Repeated person records per source.
WITH per_key AS (
    SELECT source_file, person_uid AS k, count(*) AS c FROM person_records GROUP BY ALL
    UNION ALL SELECT source_file, resp_id, count(*) FROM roster_responses GROUP BY ALL)
SELECT source_file, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_keys,
       (sum(c) - count(*))::BIGINT AS n_repeated_rows, count(*) FILTER (WHERE c > 1)::BIGINT AS n_keys_repeated
FROM per_key GROUP BY source_file
