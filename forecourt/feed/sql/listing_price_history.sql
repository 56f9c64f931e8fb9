-- The runs of equal prices in each advert's sightings.
-- uses: valid_sightings
WITH versioned AS (
    SELECT *,
        count(*) FILTER (price IS DISTINCT FROM previous_price)
            OVER (PARTITION BY ad_id ORDER BY visit) AS version
    FROM valid_sightings
)
SELECT ad_id, version::INTEGER AS price_version, price, min(last_seen) AS valid_from,
    lead(min(last_seen)) OVER runs AS valid_to, count(*) AS sighting_count,
    price - lag(price) OVER runs AS price_change
FROM versioned
GROUP BY ad_id, version, price
WINDOW runs AS (PARTITION BY ad_id ORDER BY version)
