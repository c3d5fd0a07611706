SELECT * EXCLUDE (changes_applied) FROM (${students_update_non_null})
