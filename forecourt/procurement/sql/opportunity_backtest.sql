-- Each listing against the peers created in the 28 days before it.
-- uses: scored_listings
WITH dated AS (SELECT *, date_created::DATE AS day FROM scored_listings),
known AS (
    SELECT brand, model, registration_year, days.day, count(*) AS peers,
        floor(quantile_cont((price * 100)::BIGINT, 0.25) + 0.5)::BIGINT * 0.01 AS earlier_p25
    FROM (SELECT DISTINCT brand, model, registration_year, day FROM dated) AS days
    JOIN dated AS earlier USING (brand, model, registration_year)
    WHERE days.day - earlier.day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT listing_id, price, coalesce(peers, 0) AS earlier_peers, earlier_p25,
    coalesce(
        price < earlier_p25
            AND registration_year >= 2003 AND damage_status = 'No Damage' AND kilometer < 150000,
        false
    ) AS flagged_at_creation,
    flagged AS flagged_in_hindsight
FROM dated
LEFT JOIN known USING (brand, model, registration_year, day)
