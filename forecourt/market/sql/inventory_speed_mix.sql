-- The stock by speed segment.
-- uses: valid_listings
SELECT inventory_speed_segment,
    count(*) AS total_listings,
    100 * count(*) / sum(count(*)) OVER () AS listing_share_percent,
    avg(price) AS average_price,
    avg(listing_days) AS average_listing_days
FROM valid_listings
GROUP BY inventory_speed_segment
