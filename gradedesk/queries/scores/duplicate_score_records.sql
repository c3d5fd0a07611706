SELECT lastname, firstname, faculty, course, score, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM students
GROUP BY ALL
HAVING copies > 1
