WITH people AS (
    SELECT faculty, lastname, firstname, count(*) AS score_rows, sum(score)::DOUBLE / count(*) AS mean_score
    FROM students
    WHERE score BETWEEN 0 AND 100
    GROUP BY ALL
    HAVING score_rows >= 5
)
SELECT *, rank() OVER (PARTITION BY faculty ORDER BY mean_score DESC) AS place FROM people QUALIFY place <= 10
