SELECT request_id,
       bool_or(document IS NULL) AS malformed,
       max(text) FILTER (field = 'lastname') AS lastname,
       max(text) FILTER (field = 'firstname') AS firstname,
       max(day) FILTER (field = 'birth_date') AS birth_date,
       max(text) FILTER (field = 'phone') AS phone,
       max(text) FILTER (field = 'email') AS email,
       max(items) AS issues,
       max(instant) FILTER (field = 'issue_datetime') AS issue_datetime,
       coalesce(
           list(field || ':' || code ORDER BY field_no) FILTER (
               code IN ('missing', 'bad_type') OR code = 'bad_format' AND field IN ('birth_date', 'issue_datetime')
           ),
           []
       ) AS problems
FROM (${appeal_body_fields})
GROUP BY request_id
