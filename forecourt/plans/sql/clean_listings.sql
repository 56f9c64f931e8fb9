-- The clean listings, numbered in an order that leaves only identical rows tied.
-- uses: valid_listings
SELECT
    row_number() OVER (
        ORDER BY date_crawled NULLS FIRST, name NULLS FIRST, price, registration_year,
            postal_code NULLS FIRST, date_created, last_seen, seller NULLS FIRST,
            offer_type NULLS FIRST, abtest NULLS FIRST, vehicle_type NULLS FIRST,
            registration_month NULLS FIRST, gearbox, power_ps, model NULLS FIRST, brand NULLS FIRST,
            kilometer NULLS FIRST, fuel_type, damage_status, latitude NULLS FIRST,
            longitude NULLS FIRST
    ) AS listing_id,
    *
FROM valid_listings
