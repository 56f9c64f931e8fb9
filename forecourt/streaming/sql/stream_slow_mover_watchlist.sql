-- The adverts whose latest sighting is over 30 days after their creation.
-- uses: valid_sightings
SELECT ad_id, brand, model, listing_days, inventory_risk_segment,
    arg_min(price, visit) OVER advert AS first_price, price AS current_price,
    count(*) FILTER (price < previous_price) OVER advert AS price_cuts,
    100 * (first_price - price) / first_price AS reduction_percent
FROM valid_sightings
WINDOW advert AS (PARTITION BY ad_id)
QUALIFY is_latest AND listing_days > 30
