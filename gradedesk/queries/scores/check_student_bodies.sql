SELECT DISTINCT seq, http_method, if(code = 'malformed', 'body', field) AS field, code
FROM (${student_body_fields})
WHERE code IS NOT NULL
