-- Mean prices of automatic and manual cars.
-- uses: valid_listings
SELECT avg(price) FILTER (gearbox = 'Automatic') AS automatic_avg_price,
    avg(price) FILTER (gearbox = 'Manual') AS manual_avg_price,
    100 * automatic_avg_price / manual_avg_price - 100 AS gearbox_premium_percent
FROM valid_listings
