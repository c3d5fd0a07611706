WITH hourly AS (
    SELECT left(right(phone, 10), 3) AS area,
           issue,
           date_trunc('hour', issue_datetime) AS hour_start,
           count(DISTINCT right(phone, 10)) AS subscribers
    FROM (SELECT *, unnest(issues) AS issue FROM appeals)
    WHERE issue IS NOT NULL
    GROUP BY ALL
)
SELECT hourly.*, coalesce(sum(earlier.subscribers), 0) / 168 AS baseline
FROM hourly
LEFT JOIN hourly AS earlier
    ON earlier.area = hourly.area
    AND earlier.issue = hourly.issue
    AND earlier.hour_start < hourly.hour_start
    AND earlier.hour_start >= hourly.hour_start - INTERVAL 168 HOURS
WHERE hourly.subscribers >= 5
GROUP BY ALL
HAVING hourly.subscribers >= 8 * baseline
