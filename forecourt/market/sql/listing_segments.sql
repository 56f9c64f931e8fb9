-- Each combination of the four segments.
-- uses: valid_listings
SELECT mileage_band, mileage_band_sort, power_band, inventory_speed_segment,
    inventory_risk_segment,
    count(*) AS total_listings,
    avg(price) AS average_price
FROM valid_listings
GROUP BY mileage_band, mileage_band_sort, power_band, inventory_speed_segment,
    inventory_risk_segment
