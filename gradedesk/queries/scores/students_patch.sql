WITH patches AS (SELECT * FROM (${student_calls_parsed}) WHERE http_method = 'PUT' AND valid AND NOT sets_null)
SELECT id,
       coalesce(arg_max(patches.lastname, seq), any_value(students.lastname)) AS lastname,
       coalesce(arg_max(patches.firstname, seq), any_value(students.firstname)) AS firstname,
       coalesce(arg_max(patches.faculty, seq), any_value(students.faculty)) AS faculty,
       coalesce(arg_max(patches.course, seq), any_value(students.course)) AS course,
       coalesce(arg_max(patches.score, seq), any_value(students.score)) AS score,
       count(seq) AS patches_applied
FROM students
LEFT JOIN patches ON student_id = id
GROUP BY id
