SELECT DISTINCT request_id, if(code = 'malformed', 'body', field) AS field, code
FROM (${appeal_body_fields})
WHERE code IS NOT NULL
