SELECT request_id, field, CASE WHEN code IS NULL THEN text END AS valid_name, code
FROM (${appeal_body_fields})
WHERE field IN ('lastname', 'firstname')
