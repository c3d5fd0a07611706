WITH stored AS (
    SELECT created_at FROM appeals UNION ALL BY NAME SELECT created_at, request_id FROM (${accepted_appeals})
)
SELECT created_at::DATE AS created_date,
       count(*) AS stored_appeals,
       count(request_id) AS new_appeals,
       count(*) AS distinct_ids
FROM stored
GROUP BY created_date
