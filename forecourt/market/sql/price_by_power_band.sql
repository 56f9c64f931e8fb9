-- Share and mean price by power band.
-- uses: valid_listings
SELECT power_band,
    count(*) AS total_listings,
    100 * count(*) / sum(count(*)) OVER () AS listing_share_percent,
    avg(price) AS average_price
FROM valid_listings
GROUP BY power_band
