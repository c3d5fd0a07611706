SELECT seq,
       student_id,
       id IS NOT NULL AND seq = min(seq) OVER (PARTITION BY student_id) AS deleted,
       (SELECT count(*) FROM (${students_remaining})) AS rows_left
FROM student_requests
LEFT JOIN students ON id = student_id
WHERE http_method = 'DELETE'
