SELECT appeal_id,
       first_value(appeal_id) OVER copies AS original_id,
       row_number() OVER copies - 1 AS repeat_no,
       (epoch_us(created_at) - epoch_us(first_value(created_at) OVER copies)) // 1000000 AS seconds_after
FROM appeals
WINDOW copies AS (
    PARTITION BY lastname, firstname, birth_date, phone, email, issues, issue_datetime ORDER BY created_at, appeal_id
)
QUALIFY repeat_no > 0
