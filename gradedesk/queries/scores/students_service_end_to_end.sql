-- Each stage's table stands in for `students` in the statements that describe and change it.
WITH loaded AS (${scores_csv_load}),
changed AS (WITH students AS (FROM loaded) FROM (${students_service_merge}))
SELECT 'opened' AS stage, *, (SELECT max(id) FROM students) AS max_id FROM (${table_statistics})
UNION ALL
SELECT 'loaded', *, (SELECT max(id) FROM loaded) FROM (WITH students AS (FROM loaded) ${table_statistics})
UNION ALL
SELECT 'changed', *, (SELECT max(id) FROM changed) FROM (WITH students AS (FROM changed) ${table_statistics})
UNION ALL
SELECT 'cleared', 0, 0, 0, 0, NULL
