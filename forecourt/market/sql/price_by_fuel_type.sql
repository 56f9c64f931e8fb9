-- Mean price by fuel.
-- uses: valid_listings
SELECT fuel_type,
    count(*) AS total_listings,
    avg(price) AS average_price
FROM valid_listings
GROUP BY fuel_type
