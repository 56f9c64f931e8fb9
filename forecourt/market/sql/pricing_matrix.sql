-- Mean price of each model in each mileage band.
-- uses: named_listings
SELECT brand, model,
    count(*) AS total_listings,
    avg(price) FILTER (mileage_band_sort = 1) AS price_under_50k,
    avg(price) FILTER (mileage_band_sort = 2) AS price_50k_100k,
    avg(price) FILTER (mileage_band_sort = 3) AS price_100k_150k,
    avg(price) FILTER (mileage_band_sort = 4) AS price_150k_plus
FROM named_listings
GROUP BY brand, model
