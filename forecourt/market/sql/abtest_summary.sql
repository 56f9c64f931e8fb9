-- The experiment groups side by side.
-- uses: valid_listings
SELECT abtest,
    count(*) AS total_listings,
    avg(price) AS average_price,
    avg(listing_days) AS average_listing_days
FROM valid_listings
GROUP BY abtest
