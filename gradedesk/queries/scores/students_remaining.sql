-- The records that no DELETE names.
SELECT * FROM students ANTI JOIN student_requests ON student_id = id AND http_method = 'DELETE'
