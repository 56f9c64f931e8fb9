-- The whole market in one row.
-- uses: valid_listings
SELECT count(*) AS total_listings,
    avg(price) AS average_price,
    avg(kilometer) AS average_mileage,
    avg(vehicle_age) AS average_vehicle_age,
    avg(listing_days) AS average_listing_days
FROM valid_listings
