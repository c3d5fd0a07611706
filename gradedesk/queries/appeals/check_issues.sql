SELECT request_id, CASE WHEN code IS NULL THEN issues END AS issues, first_offender, code
FROM (${appeal_body_fields})
WHERE field = 'issues'
