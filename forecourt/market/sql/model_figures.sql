-- Supply, duration, price and mileage of each model.
-- uses: named_listings
SELECT brand, model,
    count(*) AS total_listings,
    avg(listing_days) AS average_listing_days,
    avg(price) AS average_price,
    avg(kilometer) AS average_mileage
FROM named_listings
GROUP BY brand, model
