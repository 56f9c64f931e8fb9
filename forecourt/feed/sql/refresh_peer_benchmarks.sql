-- A full rebuild of the benchmarks over the snapshot and the adverts' latest sightings.
-- uses: peer_price_percentiles, upsert_current_listings
WITH market AS (
    SELECT brand, model, registration_year, price, NULL AS ad_id FROM valid_listings
    UNION ALL
    SELECT brand, model, registration_year, price, ad_id FROM upsert_current_listings
)
SELECT brand, model, registration_year,
    floor(quantile_cont((price * 100)::BIGINT, 0.25) + 0.5)::BIGINT * 0.01 AS model_price_p25,
    floor(quantile_cont((price * 100)::BIGINT, 0.5) + 0.5)::BIGINT * 0.01 AS model_price_median,
    floor(quantile_cont((price * 100)::BIGINT, 0.75) + 0.5)::BIGINT * 0.01 AS model_price_p75,
    count(*) AS peer_group_size,
    max(snapshot.model_price_median) AS previous_median,
    count(ad_id) AS added_adverts
FROM market
NATURAL LEFT JOIN peer_price_percentiles AS snapshot
WHERE brand IS NOT NULL AND model IS NOT NULL
GROUP BY brand, model, registration_year
