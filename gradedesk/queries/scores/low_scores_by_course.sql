SELECT * FROM students WHERE course = 'Основы тарнологии' AND score < 30
