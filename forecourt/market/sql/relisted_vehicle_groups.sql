-- Listings of one car, found by testing all pairs and following every link.
-- uses: clean_listings
WITH RECURSIVE links AS (
    SELECT one.listing_id AS source, other.listing_id AS target
    FROM clean_listings AS one
    JOIN clean_listings AS other USING (
        brand, model, registration_year, registration_month, power_ps, kilometer, postal_code
    )
    WHERE least(one.price, other.price) >= 0.9 * greatest(one.price, other.price)
        AND one.date_created::DATE - other.last_seen::DATE <= 7
        AND other.date_created::DATE - one.last_seen::DATE <= 7
),
reach AS (
    SELECT listing_id, listing_id AS reached FROM clean_listings
    UNION
    SELECT listing_id, target FROM reach JOIN links ON source = reached
)
SELECT listing_id, listing_days, vehicle_id, count(*) OVER vehicle AS vehicle_listings,
    (max(last_seen::DATE) OVER vehicle - min(date_created::DATE) OVER vehicle)::INTEGER
        AS days_on_market
FROM clean_listings
JOIN (SELECT listing_id, min(reached) AS vehicle_id FROM reach GROUP BY ALL) USING (listing_id)
WINDOW vehicle AS (PARTITION BY vehicle_id)
