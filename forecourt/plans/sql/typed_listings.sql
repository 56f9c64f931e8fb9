-- The snapshot under clean names and types.
-- uses: staged_rows
SELECT * EXCLUDE (origin, original, file_id, sighting_id, ad_id, sent_at, broken_rules)
FROM staged_rows
WHERE origin = 'snapshot'
