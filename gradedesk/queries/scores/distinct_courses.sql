SELECT DISTINCT course FROM students
