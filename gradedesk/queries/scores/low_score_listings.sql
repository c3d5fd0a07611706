SELECT course,
       row_number() OVER (PARTITION BY course ORDER BY id) AS item_no,
       id,
       item_no || '. ' || lastname || ' ' || firstname || ' (' || faculty || '): ' || score AS label
FROM students
WHERE score < 30
