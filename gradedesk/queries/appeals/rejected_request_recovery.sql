WITH callers AS (
    SELECT request_id,
           received_at,
           max(right(phone, 10)) FILTER (field = 'phone' AND code IS NULL) AS subscriber,
           count(code) = 0 AS accepted
    FROM (${appeal_body_fields})
    GROUP BY request_id, received_at
)
SELECT failed.request_id,
       failed.subscriber,
       first(later.request_id ORDER BY later.received_at, later.request_id) AS recovered_by,
       min(later.received_at) AS recovered_at
FROM callers AS failed
LEFT JOIN callers AS later
    ON later.accepted
    AND later.subscriber = failed.subscriber
    AND later.received_at > failed.received_at
    AND later.received_at <= failed.received_at + INTERVAL 24 HOURS
WHERE NOT failed.accepted AND failed.subscriber IS NOT NULL
GROUP BY failed.request_id, failed.subscriber
