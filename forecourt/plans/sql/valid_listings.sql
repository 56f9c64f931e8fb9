-- The snapshot's clean listings, without ids.
-- uses: valid_rows
SELECT * EXCLUDE (origin, sighting_id, ad_id, sent_at) FROM valid_rows WHERE origin = 'snapshot'
