-- arg_max passes over rows whose value is null.
SELECT id,
       coalesce(arg_max(changes.lastname, seq), any_value(students.lastname)) AS lastname,
       coalesce(arg_max(changes.firstname, seq), any_value(students.firstname)) AS firstname,
       coalesce(arg_max(changes.faculty, seq), any_value(students.faculty)) AS faculty,
       coalesce(arg_max(changes.course, seq), any_value(students.course)) AS course,
       coalesce(arg_max(changes.score, seq), any_value(students.score)) AS score,
       count(DISTINCT seq) AS changes_applied
FROM students
LEFT JOIN student_changes AS changes ON student_id = id
GROUP BY id
