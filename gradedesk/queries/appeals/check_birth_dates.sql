SELECT request_id,
       CASE WHEN code IS NULL THEN day END AS birth_date,
       ((received_at::DATE - birth_date) // 365)::INTEGER AS age,
       code
FROM (${appeal_body_fields})
WHERE field = 'birth_date'
