-- One row per request and member of its body: the value as given and as cleaned, and its error code.
WITH bodies AS (
    SELECT request_id,
           received_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document,
           unnest(['lastname', 'firstname', 'birth_date', 'phone', 'email', 'issues', 'issue_datetime']) AS field,
           unnest(range(7)) AS field_no
    FROM appeal_requests
),
members AS (
    SELECT *,
           json_type(document, field) AS kind,
           CASE WHEN kind = 'VARCHAR' AND field <> 'issues' THEN json_extract_string(document, field) END AS text,
           CASE WHEN kind = 'ARRAY' AND field = 'issues'
                     AND list_has_all(['VARCHAR'], json_type(document, '$.issues[*]'))
                THEN json_extract_string(document, '$.issues[*]') END AS items
    FROM bodies
),
time_texts AS (SELECT text FROM members WHERE field = 'issue_datetime'),
cleaned AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text NOT LIKE '0000%'
                THEN try_cast(text AS DATE) END AS day,
           regexp_replace(text, '[^\p{Nd}+]', '', 'g') AS phone,
           regexp_replace(text, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g') AS address,
           split_part(address, '@', 1) || '@' || lower(split_part(address, '@', 2)) AS email,
           list_filter(items, lambda item, place: list_position(items, item) = place) AS issues,
           list_filter(
               items, lambda item: item NOT IN ('нет доступа к сети', 'не работает телефон', 'не приходят письма')
           )[1] AS first_offender
    FROM members
    LEFT JOIN (${iso_instants}) USING (text)
)
SELECT *,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN kind IS NULL OR kind = 'NULL' THEN 'missing'
            WHEN text IS NULL AND items IS NULL THEN 'bad_type'
            WHEN field IN ('lastname', 'firstname') THEN
                CASE WHEN text = '' THEN 'empty'
                     WHEN NOT regexp_full_match(text, '[А-ЯЁ][а-яё]+\n?') THEN 'bad_format' END
            WHEN field = 'birth_date' THEN
                CASE WHEN day IS NULL THEN 'bad_format'
                     WHEN received_at::DATE - day < 1 THEN 'not_in_past'
                     WHEN received_at::DATE - day > 55114 THEN 'too_old' END
            WHEN field = 'phone' THEN
                CASE WHEN NOT regexp_full_match(phone, '(\+7|8)\p{Nd}{10}') THEN 'bad_format' END
            WHEN field = 'email' THEN
                CASE WHEN length(address) > 254 OR NOT regexp_full_match(
                         address,
                         '[\w!#$%&''*+/=?^`{|}~-]+(\.[\w!#$%&''*+/=?^`{|}~-]+)*'
                         || '@[[:alnum:]]+(-+[[:alnum:]]+)*(\.[[:alnum:]]+(-+[[:alnum:]]+)*)+'
                     ) THEN 'bad_format' END
            WHEN field = 'issues' THEN
                CASE WHEN len(items) = 0 THEN 'empty' WHEN first_offender IS NOT NULL THEN 'not_allowed' END
            WHEN instant IS NULL THEN 'bad_format'
            WHEN instant > received_at THEN 'in_future' END AS code
FROM cleaned
