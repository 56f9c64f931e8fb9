-- Listings by the conditions of the flag that they fail.
-- uses: scored_listings
WITH judged AS (
    SELECT listing_id,
        [
            number FOR number IN [
                if(registration_year >= 2003, NULL, 1),
                if(damage_status = 'No Damage', NULL, 2),
                if(kilometer < 150000, NULL, 3),
                if(price < model_price_p25, NULL, 4)
            ] IF number IS NOT NULL
        ] AS failed
    FROM scored_listings
)
SELECT step, condition, count(*) FILTER (failed[1] = step) AS removed_listings,
    count(*) FILTER (failed = [] OR failed[1] > step) AS remaining_listings,
    100 * remaining_listings / nullif(count(listing_id), 0) AS remaining_percent,
    count(*) FILTER (failed = [step]) AS near_misses
FROM (VALUES (1, 'recent'), (2, 'undamaged'), (3, 'low mileage'), (4, 'cheap'))
    AS steps (step, condition)
LEFT JOIN judged ON true
GROUP BY step, condition
