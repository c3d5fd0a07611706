SELECT * FROM students WHERE faculty = 'Факультет вельтроники'
