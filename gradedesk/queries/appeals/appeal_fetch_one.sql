WITH oldest AS (SELECT appeal_id FROM appeals ORDER BY created_at, appeal_id LIMIT 1),
newest AS (SELECT appeal_id FROM appeals ORDER BY created_at DESC, appeal_id LIMIT 1),
asked AS (
    SELECT 'oldest' AS "call", appeal_id FROM oldest
    UNION ALL SELECT 'newest', appeal_id FROM newest
    UNION ALL SELECT 'padded', appeal_id || ' ' FROM oldest
    UNION ALL SELECT 'unknown', 'no-such-appeal'
)
SELECT asked.*, appeals.appeal_id IS NOT NULL AS found, appeals.* EXCLUDE (appeal_id)
FROM asked
LEFT JOIN appeals ON asked.appeal_id = appeals.appeal_id
