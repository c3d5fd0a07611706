WITH events AS (
    SELECT * FROM students
    UNION ALL BY NAME
    SELECT DISTINCT * RENAME (student_id AS id) FROM student_changes WHERE student_id IN (SELECT id FROM students)
),
states AS (
    SELECT id,
           seq,
           struct_pack(
               lastname := last_value(lastname IGNORE NULLS) OVER so_far,
               firstname := last_value(firstname IGNORE NULLS) OVER so_far,
               faculty := last_value(faculty IGNORE NULLS) OVER so_far,
               course := last_value(course IGNORE NULLS) OVER so_far,
               score := last_value(score IGNORE NULLS) OVER so_far
           ) AS record
    FROM events
    WINDOW so_far AS (PARTITION BY id ORDER BY seq NULLS FIRST)
),
versions AS (
    SELECT * FROM states QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT id, row_number() OVER in_turn - 1 AS version_no, seq AS from_seq, lead(seq) OVER in_turn AS to_seq, record.*
FROM versions
WINDOW in_turn AS (PARTITION BY id ORDER BY seq NULLS FIRST)
