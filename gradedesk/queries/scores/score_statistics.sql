SELECT count(*) AS total_students,
       coalesce(printf('%.2f', sum(score)::DOUBLE / count(*))::DOUBLE, 0) AS average_score,
       max(score) AS max_score,
       min(score) AS min_score
FROM students
