SELECT request_id, CASE WHEN code IS NULL THEN phone END AS phone, code
FROM (${appeal_body_fields})
WHERE field = 'phone'
