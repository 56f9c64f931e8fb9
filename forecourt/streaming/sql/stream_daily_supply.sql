-- Each brand's day, over the sightings sent within 48 hours.
-- uses: valid_sightings
SELECT last_seen::DATE AS seen_date, brand, count(*) AS sighting_count,
    count(DISTINCT ad_id) AS advert_count, min(price) AS min_price, avg(price) AS average_price
FROM valid_sightings
WHERE date_diff('second', last_seen, sent_at) <= 48 * 3600
GROUP BY ALL
