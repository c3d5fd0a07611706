WITH gaps AS (
    SELECT right(phone, 10) AS subscriber,
           created_at,
           issues,
           created_at > lag(created_at) OVER (PARTITION BY subscriber ORDER BY created_at) + INTERVAL 24 HOURS AS opens
    FROM appeals
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY subscriber ORDER BY created_at) AS episode FROM gaps)
SELECT subscriber,
       min(created_at) AS started_at,
       max(created_at) AS ended_at,
       count(*) AS appeal_count,
       list_sort(list_distinct(flatten(list(issues)))) AS issues
FROM numbered
GROUP BY subscriber, episode
