SELECT * FROM students
UNION ALL
SELECT * REPLACE (id + (SELECT coalesce(max(id), 0) FROM students) AS id) FROM (${csv_loadable_records})
