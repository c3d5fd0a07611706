SELECT (SELECT coalesce(max(id), 0) FROM students) + row_number() OVER (ORDER BY batch_id, seq) AS id,
       lastname, firstname, faculty, course, score, batch_id, seq,
       count(*) OVER (PARTITION BY batch_id) AS batch_rows
FROM student_batches
WHERE batch_id NOT IN (
    SELECT batch_id FROM student_batches WHERE lastname || firstname || faculty || course || score IS NULL
)
