SELECT lookup_id, created_at IS NOT NULL AS found, calls.appeal_id, appeals.* EXCLUDE (appeal_id)
FROM (SELECT DISTINCT * FROM appeal_lookups) AS calls
LEFT JOIN appeals ON appeals.appeal_id = calls.appeal_id
