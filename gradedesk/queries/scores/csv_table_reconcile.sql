WITH in_files AS (SELECT * EXCLUDE (id), count(*) AS file_rows FROM (${csv_loadable_records}) GROUP BY ALL),
in_table AS (SELECT * EXCLUDE (id), count(*) AS copies FROM students GROUP BY ALL)
SELECT in_files.*, coalesce(copies, 0) AS table_rows, greatest(file_rows - table_rows, 0) AS missing_rows
FROM in_files
LEFT JOIN in_table USING (lastname, firstname, faculty, course, score)
