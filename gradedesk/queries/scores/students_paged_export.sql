WITH paged AS (
    SELECT id,
           (row_number() OVER (ORDER BY id) - 1) // 100 * 100 AS page_skip,
           id IN (SELECT id FROM (${students_audit})) AS unsound
    FROM students
)
SELECT page_skip,
       min(id) AS first_id,
       max(id) AS last_id,
       count(*) AS row_count,
       count(*) FILTER (unsound) AS bad_rows,
       bad_rows = 0 AS servable
FROM paged
GROUP BY page_skip
