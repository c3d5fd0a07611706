WITH files AS (SELECT file_id, list(line_text ORDER BY line_no) AS lines FROM score_csv_lines GROUP BY file_id)
SELECT file_id,
       len(lines) AS line_count,
       min(file_id) OVER (PARTITION BY lines) AS first_file_id,
       first_file_id <> file_id AS is_repeat
FROM files
