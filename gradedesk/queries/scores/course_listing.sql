SELECT course, row_number() OVER (ORDER BY min(id)) AS item_no, item_no || '. ' || course AS label
FROM students
GROUP BY course
