SELECT seq, student_id, id IS NOT NULL AS found, lastname, firstname, faculty, course, score
FROM student_requests
LEFT JOIN students ON id = student_id
WHERE http_method = 'GET'
