WITH answered AS (
    SELECT calls.seq,
           CASE WHEN http_method NOT IN ('POST', 'GET', 'PUT', 'DELETE') THEN 'ignored'
                WHEN NOT valid THEN 'invalid'
                WHEN http_method = 'POST' THEN 'created'
                WHEN id IS NULL THEN 'not_found'
                WHEN sets_null THEN 'null_violation'
                WHEN http_method = 'PUT' THEN 'applied'
                WHEN http_method = 'DELETE' THEN 'deleted'
                ELSE 'found' END AS outcome,
           id, states.lastname, states.firstname, states.faculty, states.course, states.score
    FROM (${student_calls_parsed}) AS calls
    LEFT JOIN (${student_record_states}) AS states
        ON id = student_id
        AND coalesce(calls.seq >= states.seq, true)
        AND coalesce(calls.seq < next_seq, true)
        AND coalesce(calls.seq <= died, true)
)
SELECT * FROM answered WHERE outcome IN ('applied', 'found')
UNION ALL BY NAME
SELECT * EXCLUDE (created), 'created' AS outcome FROM (${students_create}) WHERE created
UNION ALL BY NAME
SELECT seq, outcome FROM answered WHERE outcome NOT IN ('applied', 'found', 'created')
