-- Every uploaded line with its five fields and the fault that keeps it from loading.
WITH split AS (
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
               lambda field: CASE WHEN field LIKE '"%'
                   THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                        || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                   ELSE field END
           ) AS fields
    FROM score_csv_lines
),
headers AS (
    SELECT file_id,
           list_transform(
               ['Фамилия', 'Имя', 'Факультет', 'Курс', 'Оценка'],
               lambda name: len(fields) + 1 - list_position(list_reverse(fields), name)
           ) AS places
    FROM split
    WHERE is_header
)
SELECT file_id,
       line_no,
       NOT is_header AND line_text <> '' AS is_record,
       fields[places[1]] AS lastname,
       fields[places[2]] AS firstname,
       fields[places[3]] AS faculty,
       fields[places[4]] AS course,
       CASE WHEN regexp_full_match(fields[places[5]], ' *[+-]?[0-9]+ *')
            THEN try_cast(fields[places[5]] AS INTEGER) END AS score,
       CASE WHEN list_count(places) < 5 THEN 'missing_column'
            WHEN is_record AND len(fields) < list_max(places) THEN 'short_line'
            WHEN is_record AND score IS NULL THEN 'bad_score' END AS fault
FROM split
JOIN headers USING (file_id)
