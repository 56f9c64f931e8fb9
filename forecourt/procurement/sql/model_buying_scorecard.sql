-- The buyers' measures for every model with at least 100 listings.
-- uses: scored_listings
SELECT brand, model,
    count(*) AS total_listings,
    median(price::DOUBLE) AS median_price,
    avg(listing_days) AS average_listing_days,
    100 * avg((listing_days < 7)::INTEGER) AS fast_moving_share_percent,
    100 * avg((inventory_risk_segment = 'High Risk')::INTEGER) AS high_risk_share_percent,
    count(*) FILTER (flagged) AS underpriced_count,
    sum(if(flagged, model_price_median - price, 0)) AS total_gap_to_median
FROM scored_listings
WHERE peer_group_size IS NOT NULL
GROUP BY brand, model
HAVING count(*) >= 100
