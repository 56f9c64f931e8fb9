-- Each brand's share of the listings that name one.
-- uses: valid_listings
SELECT brand,
    count(*) AS total_listings,
    100 * count(*) / sum(count(*)) OVER () AS listing_share_percent
FROM valid_listings
WHERE brand IS NOT NULL
GROUP BY brand
