-- Rows and columns of every source file.
SELECT source_file, 'dta' AS file_format, count(*) AS n_rows, 16 AS n_cols FROM person_records GROUP BY source_file
UNION ALL SELECT source_file, 'dta', count(*), 15 FROM household_records GROUP BY source_file
UNION ALL SELECT source_file, 'csv', count(*), 16 FROM roster_responses GROUP BY source_file
