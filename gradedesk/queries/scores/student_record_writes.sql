-- Every creation of a record and every patch that reaches one, with the span of seqs in which the record exists.
WITH calls AS (${student_calls_parsed}),
births AS (
    SELECT * FROM students
    UNION ALL BY NAME
    SELECT * EXCLUDE (created) FROM (${students_create}) WHERE created
),
lives AS (
    SELECT id, births.seq AS born, min(calls.seq) FILTER (births.seq IS NULL OR calls.seq > births.seq) AS died
    FROM births
    LEFT JOIN calls ON student_id = id AND http_method = 'DELETE'
    GROUP BY id, births.seq
)
SELECT * FROM lives JOIN births USING (id)
UNION ALL BY NAME
SELECT lives.*, seq, lastname, firstname, faculty, course, score
FROM lives
JOIN calls ON student_id = id
WHERE http_method = 'PUT' AND valid AND NOT sets_null AND coalesce(seq > born, true) AND coalesce(seq < died, true)
