WITH remaining AS (${students_remaining})
SELECT *, NULL::BIGINT AS seq FROM remaining
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM remaining) + row_number() OVER (ORDER BY seq),
       lastname, firstname, faculty, course, score, seq
FROM student_batches
WHERE lastname || firstname || faculty || course || score IS NOT NULL
