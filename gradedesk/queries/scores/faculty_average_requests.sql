WITH faculties AS (SELECT faculty, count(*) AS n, sum(score) AS total FROM students GROUP BY faculty)
SELECT request_id,
       faculty,
       n IS NOT NULL AS found,
       coalesce(n, 0) AS row_count,
       printf('%.2f', total::DOUBLE / n)::DOUBLE AS average_score,
       coalesce(average_score, 0) AS average_or_zero
FROM report_requests
LEFT JOIN faculties USING (faculty)
WHERE route = 'faculty_average'
