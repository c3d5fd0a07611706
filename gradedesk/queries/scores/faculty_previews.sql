SELECT faculty,
       row_number() OVER (PARTITION BY faculty ORDER BY id) AS item_no,
       id,
       item_no || '. ' || lastname || ' ' || firstname || ' - ' || course || ': ' || score AS label,
       count(*) OVER (PARTITION BY faculty) AS faculty_rows
FROM students
QUALIFY item_no <= 5
