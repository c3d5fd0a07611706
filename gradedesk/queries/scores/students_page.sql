SELECT * FROM students ORDER BY id LIMIT 100
