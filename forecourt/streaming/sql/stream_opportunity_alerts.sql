-- The distinct offers in the feed that undercut the snapshot's benchmarks.
-- uses: valid_sightings, peer_price_percentiles
SELECT DISTINCT ad_id, brand, model, registration_year, price, model_price_p25, model_price_median,
    100 * (model_price_median - price) / model_price_median AS discount_to_median_percent
FROM valid_sightings
NATURAL JOIN peer_price_percentiles
WHERE price < model_price_p25
    AND registration_year >= 2003 AND damage_status = 'No Damage' AND kilometer < 150000
