SELECT CASE WHEN faculty IS NULL AND course IS NULL THEN 'all'
            WHEN course IS NULL THEN 'faculty'
            WHEN faculty IS NULL THEN 'course'
            ELSE 'pair' END AS grain,
       faculty,
       course,
       count(*) AS row_count,
       count(*) FILTER (score < 30) AS low_rows,
       min(score) AS min_score,
       max(score) AS max_score,
       printf('%.2f', sum(score)::DOUBLE / count(*))::DOUBLE AS avg_score
FROM students
GROUP BY CUBE (faculty, course)
HAVING count(*) > 0
