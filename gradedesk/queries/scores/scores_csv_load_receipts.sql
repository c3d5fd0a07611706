WITH files AS (
    SELECT file_id,
           count(*) FILTER (fault = 'missing_column') > 0 AS lacks_column,
           count(*) FILTER (is_record) AS record_count,
           count(*) FILTER (fault <> 'missing_column') AS bad_lines,
           min(line_no) FILTER (fault <> 'missing_column') AS first_bad_line
    FROM (${csv_lines_parsed})
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN lacks_column THEN 'missing_column' WHEN bad_lines > 0 THEN 'bad_line' ELSE 'loaded' END AS outcome,
       record_count,
       CASE WHEN outcome = 'loaded' THEN record_count ELSE 0 END AS rows_loaded,
       bad_lines,
       first_bad_line
FROM files
