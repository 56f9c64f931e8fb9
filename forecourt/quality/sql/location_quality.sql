-- Each listing's place on the map, checked against its postal area.
-- uses: clean_listings
WITH centres AS (
    SELECT * FROM postal_areas WHERE abs(centre_latitude) <= 90 AND abs(centre_longitude) <= 180
),
judged AS (
    SELECT *,
        coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS usable,
        CASE
            WHEN centre_latitude IS NULL THEN if(usable, 'unchecked', 'unlocated')
            WHEN NOT usable THEN 'filled'
            WHEN sin(radians(latitude)) * sin(radians(centre_latitude))
                + cos(radians(latitude)) * cos(radians(centre_latitude))
                * cos(radians(longitude - centre_longitude)) >= cos(25 / 6371) THEN 'confirmed'
            ELSE 'moved'
        END AS location_status
    FROM clean_listings AS listings
    LEFT JOIN centres AS areas ON areas.postal_code = printf('%05d', listings.postal_code)
)
SELECT listing_id, location_status,
    if(location_status IN ('unchecked', 'confirmed'), latitude, centre_latitude) AS map_latitude,
    if(location_status IN ('unchecked', 'confirmed'), longitude, centre_longitude) AS map_longitude
FROM judged
