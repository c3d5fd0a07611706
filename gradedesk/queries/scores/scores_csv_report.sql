WITH students AS (${csv_loadable_records})
SELECT 'loaded' AS section, 1::BIGINT AS item_no, NULL::VARCHAR AS label, count(*)::DOUBLE AS amount FROM students
UNION ALL
SELECT 'preview', item_no, label, NULL FROM (${faculty_previews}) WHERE faculty = 'Факультет вельтроники'
UNION ALL
SELECT 'faculty_total', 1, NULL, count(*) FROM students WHERE faculty = 'Факультет вельтроники'
UNION ALL
SELECT 'courses', item_no, label, NULL FROM (${course_listing})
UNION ALL
SELECT 'averages', row_number() OVER (ORDER BY faculty), faculty, avg_score FROM (${average_by_faculty})
UNION ALL
SELECT 'low_scores', item_no, label, NULL FROM (${low_score_listings}) WHERE course = 'Основы тарнологии'
UNION ALL
SELECT 'one_average', 1, NULL, average_or_zero FROM (${faculty_average})
