-- Each advert's sightings, cut wherever over 168 hours pass.
-- uses: valid_sightings
WITH numbered AS (
    SELECT *,
        count(*) FILTER (date_diff('second', previously_seen, last_seen) > 168 * 3600)
            OVER (PARTITION BY ad_id ORDER BY visit) AS spell
    FROM valid_sightings
)
SELECT ad_id, min(last_seen) AS spell_start, max(last_seen) AS spell_end,
    count(*) AS sighting_count, arg_min(price, visit) AS first_price,
    arg_max(price, visit) AS last_price
FROM numbered
GROUP BY ad_id, spell
