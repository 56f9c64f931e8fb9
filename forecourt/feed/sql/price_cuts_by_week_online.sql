-- Price changes between consecutive sightings, by the advert's age in weeks.
-- uses: valid_sightings
SELECT listing_days // 7 + 1 AS week_online, count(*) AS revisits,
    count(*) FILTER (price < previous_price) AS price_cuts,
    count(*) FILTER (price > previous_price) AS price_rises,
    100 * price_cuts / revisits AS cut_share_percent,
    avg(100 - 100 * price / previous_price) FILTER (price < previous_price) AS average_cut_percent
FROM valid_sightings
WHERE visit > 1
GROUP BY week_online
