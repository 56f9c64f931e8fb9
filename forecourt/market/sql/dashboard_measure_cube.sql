-- The dashboard's measures for every subset of its four filters.
-- uses: scored_listings
SELECT grouping(brand, fuel_type, gearbox, mileage_band)::INTEGER AS totalled_mask,
    brand, fuel_type, gearbox, mileage_band,
    count(*) AS total_listings, avg(price) AS average_price, median(price::DOUBLE) AS median_price,
    avg(listing_days) AS average_listing_days, count(*) FILTER (flagged) AS underpriced_count,
    count(*) FILTER (listing_days > 30) AS slow_moving_count
FROM scored_listings
GROUP BY CUBE (brand, fuel_type, gearbox, mileage_band)
HAVING count(*) > 0
