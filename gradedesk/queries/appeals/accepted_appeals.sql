-- The cleaned appeal of every valid request, without its random id.
SELECT request_id,
       max(text) FILTER (field = 'lastname') AS lastname,
       max(text) FILTER (field = 'firstname') AS firstname,
       max(day) FILTER (field = 'birth_date') AS birth_date,
       max(phone) FILTER (field = 'phone') AS phone,
       max(email) FILTER (field = 'email') AS email,
       max(issues) AS issues,
       max(instant) FILTER (field = 'issue_datetime') AS issue_datetime,
       received_at AS created_at
FROM (${appeal_body_fields})
GROUP BY request_id, received_at
HAVING count(code) = 0
