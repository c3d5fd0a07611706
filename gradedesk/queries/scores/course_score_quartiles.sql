WITH courses AS (
    SELECT course, count(*) AS n, list(score ORDER BY score) AS scores, count(*) FILTER (score < 30) AS low
    FROM students
    GROUP BY course
)
SELECT course,
       n AS row_count,
       scores[ceil(n / 4)::BIGINT] AS q1_score,
       scores[ceil(n / 2)::BIGINT] AS median_score,
       scores[ceil(3 * n / 4)::BIGINT] AS q3_score,
       low / n AS low_share
FROM courses
