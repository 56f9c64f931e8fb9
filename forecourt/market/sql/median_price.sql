-- The exact median price; no row without listings.
-- uses: valid_listings
SELECT median(price::DOUBLE) AS median_price
FROM valid_listings
HAVING count(*) > 0
