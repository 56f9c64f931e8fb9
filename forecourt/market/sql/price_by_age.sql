-- Mean price by vehicle age.
-- uses: valid_listings
SELECT vehicle_age,
    count(*) AS total_listings,
    avg(price) AS average_price
FROM valid_listings
GROUP BY vehicle_age
