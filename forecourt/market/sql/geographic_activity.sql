-- Listings per grid cell of half a degree.
-- uses: valid_listings
SELECT floor(latitude * 2)::INTEGER AS lat_cell, floor(longitude * 2)::INTEGER AS lon_cell,
    count(*) AS total_listings, avg(price) AS average_price
FROM valid_listings
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
