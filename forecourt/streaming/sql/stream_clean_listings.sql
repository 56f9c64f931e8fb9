-- What the stream must have appended once it has read the whole snapshot.
-- uses: valid_listings
SELECT * FROM valid_listings
