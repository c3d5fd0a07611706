WITH judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN '' IN (lastname, firstname, faculty, course) OR length(faculty) > 50
                     OR greatest(length(lastname), length(firstname), length(course)) > 100 THEN 'bad_length'
                WHEN score NOT BETWEEN 0 AND 100 THEN 'out_of_range'
                ELSE 'loaded' END AS outcome
    FROM (${csv_lines_parsed})
    WHERE is_record
)
SELECT file_id,
       line_no,
       outcome,
       (SELECT coalesce(max(id), 0) FROM students) + row_number() OVER (ORDER BY file_id, line_no) AS id,
       lastname, firstname, faculty, course, score
FROM judged
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT file_id, line_no, outcome FROM judged WHERE outcome <> 'loaded'
