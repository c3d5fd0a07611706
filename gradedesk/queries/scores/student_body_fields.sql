-- One row per POST or PUT and field, with its value and error code.
WITH bodies AS (
    SELECT seq,
           http_method,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document,
           unnest(['lastname', 'firstname', 'faculty', 'course', 'score']) AS field
    FROM student_requests
    WHERE http_method IN ('POST', 'PUT')
)
SELECT seq,
       http_method,
       field,
       json_type(document, field) AS kind,
       json_extract_string(document, field) AS text,
       CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, '\s*[+-]?[0-9]+(\.0+)?\s*')
            THEN try_cast(text AS DOUBLE) END AS number,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN kind IS NULL OR kind = 'NULL' THEN CASE WHEN http_method = 'POST' THEN 'missing' END
            WHEN field = 'score' THEN CASE WHEN number IS NULL OR number <> floor(number) THEN 'bad_type'
                                           WHEN number NOT BETWEEN 0 AND 100 THEN 'out_of_range' END
            WHEN kind <> 'VARCHAR' THEN 'bad_type'
            WHEN length(text) NOT BETWEEN 1 AND if(field = 'faculty', 50, 100) THEN 'bad_length' END AS code
FROM bodies
