SELECT 'Институт зорметрии' AS faculty,
       count(*) > 0 AS found,
       count(*) AS row_count,
       printf('%.2f', sum(score)::DOUBLE / count(*))::DOUBLE AS average_score,
       coalesce(average_score, 0) AS average_or_zero
FROM students
WHERE students.faculty = 'Институт зорметрии'
