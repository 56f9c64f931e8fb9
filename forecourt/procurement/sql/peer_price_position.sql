-- Each price's rank among its peers, and whether it is an outlier.
-- uses: scored_listings
SELECT listing_id, price, peer_group_size,
    rank() OVER (PARTITION BY brand, model, registration_year ORDER BY price) - 1 AS cheaper_peers,
    100 * cheaper_peers / nullif(peer_group_size - 1, 0) AS price_rank_percent,
    CASE
        WHEN model_price_p25 - price > 1.5 * (model_price_p75 - model_price_p25) THEN 'low'
        WHEN price - model_price_p75 > 1.5 * (model_price_p75 - model_price_p25) THEN 'high'
        ELSE 'none'
    END AS price_outlier
FROM scored_listings
WHERE peer_group_size IS NOT NULL
