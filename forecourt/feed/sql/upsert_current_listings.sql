-- Each advert's latest sighting.
-- uses: valid_sightings
SELECT ad_id, sighting_id, min(last_seen) OVER (PARTITION BY ad_id) AS first_seen, last_seen, brand,
    model, registration_year, price, kilometer, damage_status, listing_days,
    inventory_speed_segment, inventory_risk_segment
FROM valid_sightings
QUALIFY is_latest
