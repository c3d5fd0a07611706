-- Each record as it stands after each write.
SELECT id, born, died, seq,
       last_value(lastname IGNORE NULLS) OVER so_far AS lastname,
       last_value(firstname IGNORE NULLS) OVER so_far AS firstname,
       last_value(faculty IGNORE NULLS) OVER so_far AS faculty,
       last_value(course IGNORE NULLS) OVER so_far AS course,
       last_value(score IGNORE NULLS) OVER so_far AS score,
       lead(seq) OVER so_far AS next_seq
FROM (${student_record_writes})
WINDOW so_far AS (PARTITION BY id ORDER BY seq NULLS FIRST)
