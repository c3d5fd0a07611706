SELECT faculty, count(*) AS row_count, printf('%.2f', sum(score)::DOUBLE / count(*))::DOUBLE AS avg_score
FROM (${students_update_non_null})
GROUP BY faculty
