SELECT request_id, CASE WHEN code IS NULL THEN email END AS email, code
FROM (${appeal_body_fields})
WHERE field = 'email'
