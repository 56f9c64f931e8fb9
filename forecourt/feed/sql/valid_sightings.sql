-- The feed's distinct sightings that name an advert and break no rule, in each advert's order.
-- uses: valid_rows
SELECT *,
    row_number() OVER advert AS visit,
    lead(sighting_id) OVER advert IS NULL AS is_latest,
    lag(price) OVER advert AS previous_price,
    lag(last_seen) OVER advert AS previously_seen
FROM valid_rows
WHERE origin = 'feed' AND ad_id IS NOT NULL
WINDOW advert AS (PARTITION BY ad_id ORDER BY last_seen, sighting_id)
