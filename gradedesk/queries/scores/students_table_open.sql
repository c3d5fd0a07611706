SELECT * FROM students
