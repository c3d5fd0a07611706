WITH corrected AS (${students_update_non_null}),
records AS (
    SELECT students.*, corrected.faculty AS new_faculty, corrected.score AS new_score
    FROM students
    JOIN corrected USING (id)
),
earlier AS (
    SELECT faculty, count(*) AS n, count(*) FILTER (faculty <> new_faculty) AS moved, sum(score) AS total
    FROM records
    GROUP BY faculty
),
later AS (
    SELECT new_faculty, count(*) AS n, count(*) FILTER (faculty <> new_faculty) AS moved, sum(new_score) AS total
    FROM records
    GROUP BY new_faculty
)
SELECT coalesce(faculty, new_faculty) AS faculty,
       coalesce(earlier.n, 0) AS rows_before,
       coalesce(later.n, 0) AS rows_after,
       coalesce(later.moved, 0) AS moved_in,
       coalesce(earlier.moved, 0) AS moved_out,
       printf('%.2f', earlier.total::DOUBLE / earlier.n)::DOUBLE AS avg_before,
       printf('%.2f', later.total::DOUBLE / later.n)::DOUBLE AS avg_after
FROM earlier
FULL JOIN later ON faculty = new_faculty
