WITH mixes AS (
    SELECT (floor(floor((created_at::DATE - birth_date) / 365) / 10) * 10)::INTEGER AS age_decade,
           coalesce(array_to_string(list_sort(list_distinct(issues)), '; '), '') AS issue_set,
           count(*) AS appeal_count
    FROM appeals
    GROUP BY ALL
)
SELECT *, appeal_count / sum(appeal_count) OVER (PARTITION BY age_decade) AS decade_share FROM mixes
