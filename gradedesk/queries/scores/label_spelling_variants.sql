WITH spellings AS (
    SELECT 'faculty' AS field, faculty AS spelling, count(*) AS row_count FROM students GROUP BY faculty
    UNION ALL
    SELECT 'course', course, count(*) FROM students GROUP BY course
),
compared AS (
    SELECT *, trim(regexp_replace(lower(spelling), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ') AS folded FROM spellings
)
SELECT field,
       spelling,
       folded,
       row_count,
       first_value(spelling) OVER (PARTITION BY field, folded ORDER BY row_count DESC, spelling) AS usual_spelling
FROM compared
QUALIFY count(*) OVER (PARTITION BY field, folded) > 1
