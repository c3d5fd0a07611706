WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY lastname, firstname, faculty, course ORDER BY id DESC) AS recency
    FROM students
)
SELECT lastname,
       firstname,
       faculty,
       count(*) AS score_rows,
       count(DISTINCT course) AS course_count,
       count(*) FILTER (recency = 2) AS retaken_courses,
       coalesce(list(course ORDER BY course) FILTER (recency = 1 AND score < 30), []) AS failing_courses,
       printf('%.2f', sum(score)::DOUBLE / count(*))::DOUBLE AS avg_score
FROM attempts
GROUP BY lastname, firstname, faculty
