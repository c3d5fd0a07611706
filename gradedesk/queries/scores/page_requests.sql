WITH calls AS (
    SELECT request_id, coalesce(page_skip, 0)::HUGEINT AS skipped, coalesce(page_limit, 100) AS size
    FROM report_requests
    WHERE route = 'page' AND skipped >= 0 AND size BETWEEN 1 AND 1000
),
placed AS (SELECT *, row_number() OVER (ORDER BY id) AS place FROM students)
SELECT request_id, (place - skipped)::BIGINT AS item_no, id, lastname, firstname, faculty, course, score
FROM calls
JOIN placed ON place > skipped AND place <= skipped + size
