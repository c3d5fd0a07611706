SELECT * FROM (${students_service_merge})
