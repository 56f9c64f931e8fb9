-- The clean listings that state both brand and model.
-- uses: clean_listings
SELECT * FROM clean_listings WHERE brand IS NOT NULL AND model IS NOT NULL
