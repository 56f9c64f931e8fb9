-- The most recently seen row of each advert.
-- uses: clean_listings
SELECT listing_id, brand, model, registration_year, price, last_seen, listing_days,
    count(*) OVER advert AS row_count
FROM clean_listings
WINDOW advert AS (PARTITION BY name, date_created, brand, model, registration_year, postal_code)
QUALIFY row_number() OVER (advert ORDER BY last_seen DESC, listing_id DESC) = 1
