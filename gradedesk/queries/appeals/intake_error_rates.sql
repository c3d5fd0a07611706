WITH judged AS (
    SELECT request_id, received_at::DATE AS received_date, field, code
    FROM appeal_requests
    LEFT JOIN (${appeals_quarantine}) USING (request_id)
),
days AS (
    SELECT received_date,
           count(DISTINCT request_id) AS day_requests,
           count(DISTINCT request_id) FILTER (code IS NOT NULL) AS day_rejected
    FROM judged
    GROUP BY received_date
)
SELECT received_date, field, code, count(*) AS failures, day_requests, day_rejected,
       failures / day_requests AS failure_share
FROM judged
JOIN days USING (received_date)
WHERE code IS NOT NULL
GROUP BY received_date, field, code, day_requests, day_rejected
