-- The clean table's size and ranges.
-- uses: valid_listings
SELECT count(*) AS clean_total_rows,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
    min(registration_year) AS min_registration_year,
    max(registration_year) AS max_registration_year,
    min(power_ps) AS min_power_ps, max(power_ps) AS max_power_ps,
    2016 - max_registration_year AS min_vehicle_age,
    2016 - min_registration_year AS max_vehicle_age,
    min(listing_days) AS min_listing_days, max(listing_days) AS max_listing_days,
    avg(listing_days) AS avg_listing_days
FROM valid_listings
