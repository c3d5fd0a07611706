SELECT faculty, printf('%.2f', sum(score)::DOUBLE / count(*))::DOUBLE AS avg_score
FROM students
GROUP BY faculty
