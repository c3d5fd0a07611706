-- Every call with the fields of its body; valid is null for calls that take no body.
SELECT *
FROM student_requests
LEFT JOIN (
    SELECT seq,
           count(code) = 0 AS valid,
           count(*) FILTER (kind = 'NULL') > 0 AS sets_null,
           max(text) FILTER (field = 'lastname') AS lastname,
           max(text) FILTER (field = 'firstname') AS firstname,
           max(text) FILTER (field = 'faculty') AS faculty,
           max(text) FILTER (field = 'course') AS course,
           try_cast(max(number) FILTER (field = 'score') AS INTEGER) AS score
    FROM (${student_body_fields})
    GROUP BY seq
) USING (seq)
