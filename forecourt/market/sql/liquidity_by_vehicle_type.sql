-- Duration and slow movers by body type.
-- uses: valid_listings
SELECT vehicle_type,
    count(*) AS total_listings,
    avg(listing_days) AS average_listing_days,
    count(*) FILTER (listing_days > 30) AS slow_moving_count,
    100 * avg((listing_days > 30)::INTEGER) AS slow_moving_share_percent
FROM valid_listings
GROUP BY vehicle_type
