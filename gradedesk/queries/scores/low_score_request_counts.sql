WITH calls AS (
    SELECT request_id, course, coalesce(threshold, 30) AS threshold FROM report_requests WHERE route = 'low_scores'
)
SELECT request_id,
       calls.course,
       threshold,
       threshold BETWEEN 0 AND 100 AS accepted,
       CASE WHEN accepted THEN count(id) END AS row_count,
       CASE WHEN accepted THEN min(id) END AS first_id
FROM calls
LEFT JOIN students ON students.course = calls.course AND score < threshold
GROUP BY request_id, calls.course, threshold
