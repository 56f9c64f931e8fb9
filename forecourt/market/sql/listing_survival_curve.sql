-- The Kaplan-Meier curve of each brand.
-- uses: valid_listings
WITH durations AS (
    SELECT brand, listing_days,
        (sum(count(*)) OVER (PARTITION BY brand ORDER BY listing_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (last_seen < DATE '2016-05-31') AS ended,
        count(*) FILTER (last_seen >= DATE '2016-05-31') AS censored
    FROM valid_listings
    GROUP BY brand, listing_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY brand ORDER BY listing_days) AS survival
FROM durations
