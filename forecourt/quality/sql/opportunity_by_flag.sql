-- Flagged against other listings.
-- uses: scored_listings
SELECT underpriced_flag,
    count(*) AS total_listings,
    avg(price) AS average_price,
    avg(listing_days) AS average_listing_days
FROM scored_listings
GROUP BY underpriced_flag
