WITH posts AS (SELECT * FROM (${student_calls_parsed}) WHERE http_method = 'POST')
SELECT seq,
       valid AS created,
       (SELECT coalesce(max(id), 0) FROM students) + row_number() OVER (ORDER BY seq) AS id,
       lastname, firstname, faculty, course, score
FROM posts
WHERE valid
UNION ALL BY NAME
SELECT seq, valid AS created FROM posts WHERE NOT valid
