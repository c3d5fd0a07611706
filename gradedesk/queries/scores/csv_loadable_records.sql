-- The records of the files without any fault, numbered in loading order.
WITH parsed AS (${csv_lines_parsed})
SELECT row_number() OVER (ORDER BY file_id, line_no) AS id, lastname, firstname, faculty, course, score
FROM parsed
WHERE is_record AND file_id NOT IN (SELECT file_id FROM parsed WHERE fault IS NOT NULL)
