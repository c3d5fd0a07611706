SELECT count(*) AS total_students,
       count(DISTINCT faculty) AS unique_faculties,
       count(DISTINCT course) AS unique_courses,
       coalesce(printf('%.2f', sum(score)::DOUBLE / count(*))::DOUBLE, 0) AS average_score
FROM students
