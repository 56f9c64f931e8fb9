-- Mean price by mileage band.
-- uses: valid_listings
SELECT mileage_band, mileage_band_sort,
    count(*) AS total_listings,
    avg(price) AS average_price
FROM valid_listings
GROUP BY mileage_band, mileage_band_sort
