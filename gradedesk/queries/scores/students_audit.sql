WITH fields (id, field, code, measured, lowest, highest) AS (
    SELECT id, 'lastname', 'bad_length', length(lastname), 1, 100 FROM students
    UNION ALL SELECT id, 'firstname', 'bad_length', length(firstname), 1, 100 FROM students
    UNION ALL SELECT id, 'faculty', 'bad_length', length(faculty), 1, 50 FROM students
    UNION ALL SELECT id, 'course', 'bad_length', length(course), 1, 100 FROM students
    UNION ALL SELECT id, 'score', 'out_of_range', score, 0, 100 FROM students
)
SELECT id, field, code, measured::INTEGER AS measured FROM fields WHERE measured NOT BETWEEN lowest AND highest
