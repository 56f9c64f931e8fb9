-- The ten most listed brands.
-- uses: valid_listings
SELECT brand,
    count(*) AS total_listings,
    avg(price) AS average_price,
    avg(listing_days) AS average_listing_days
FROM valid_listings
WHERE brand IS NOT NULL
GROUP BY brand
ORDER BY count(*) DESC, brand
LIMIT 10
