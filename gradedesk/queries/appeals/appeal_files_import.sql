WITH files AS (
    SELECT file_name, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS document FROM appeal_files
),
well_typed AS (
    SELECT *
    FROM files
    WHERE json_type(document, ['appeal_id', 'lastname', 'firstname', 'birth_date', 'phone', 'email', 'issue_datetime',
                               'created_at', 'issues']) = repeat(['VARCHAR'], 8) || ['ARRAY']
      AND list_has_all(['VARCHAR'], json_type(document, '$.issues[*]'))
),
time_texts AS (SELECT unnest([document ->> 'issue_datetime', document ->> 'created_at']) AS text FROM well_typed),
instants AS (${iso_instants}),
readable AS (
    SELECT file_name,
           document ->> 'appeal_id' AS appeal_id,
           document ->> 'lastname' AS lastname,
           document ->> 'firstname' AS firstname,
           try_cast(regexp_extract(document ->> 'birth_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS birth_date,
           document ->> 'phone' AS phone,
           document ->> 'email' AS email,
           json_extract_string(document, '$.issues[*]') AS issues,
           noticed.instant AS issue_datetime,
           created.instant AS created_at
    FROM well_typed
    JOIN instants AS noticed ON noticed.text = (document ->> 'issue_datetime')
    JOIN instants AS created ON created.text = (document ->> 'created_at')
    WHERE year(birth_date) > 0 AND issue_datetime IS NOT NULL AND created_at IS NOT NULL
),
judged AS (
    SELECT file_name,
           CASE WHEN appeal_id IS NULL THEN 'unreadable'
                WHEN file_name <> 'appeal_' || appeal_id || '.json' THEN 'misnamed'
                WHEN appeal_id IN (SELECT appeal_id FROM appeals) THEN 'present'
                ELSE 'imported' END AS outcome,
           readable.* EXCLUDE (file_name)
    FROM files
    LEFT JOIN readable USING (file_name)
)
SELECT * FROM judged WHERE outcome = 'imported'
UNION ALL BY NAME
SELECT file_name, outcome FROM judged WHERE outcome <> 'imported'
