-- Variable and value labels, one row per value code.
SELECT source_file, lower(trim(variable)) AS variable, label,
       CAST(v.code AS BIGINT) AS code, v.label AS value_label
FROM (SELECT source_file, variable, label,
             unnest(CASE WHEN value_labels IS NULL OR len(value_labels) = 0
                         THEN [NULL::STRUCT(code BIGINT, label VARCHAR)] ELSE value_labels END) AS v
      FROM variable_labels)
