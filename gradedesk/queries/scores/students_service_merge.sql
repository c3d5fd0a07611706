SELECT id, lastname, firstname, faculty, course, score
FROM (${student_record_states})
WHERE next_seq IS NULL AND died IS NULL
