SELECT date_trunc('hour', issue_datetime) AS hour_start,
       issue,
       count(*) AS appeal_count,
       min(created_at) AS first_received_at
FROM (SELECT *, unnest(issues) AS issue FROM (${accepted_appeals}))
GROUP BY ALL
