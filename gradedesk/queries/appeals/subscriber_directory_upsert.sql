SELECT right(phone, 10) AS subscriber,
       lastname, firstname, birth_date, phone, email,
       count(*) OVER same_subscriber AS appeal_count,
       min(created_at) OVER same_subscriber AS first_at,
       max(created_at) OVER same_subscriber AS last_at
FROM (SELECT * FROM appeals UNION ALL BY NAME SELECT * FROM (${accepted_appeals}))
WINDOW same_subscriber AS (PARTITION BY right(phone, 10))
QUALIFY row_number() OVER (same_subscriber ORDER BY created_at DESC, request_id DESC NULLS LAST, appeal_id DESC) = 1
