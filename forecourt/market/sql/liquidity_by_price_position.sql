-- Days online by a price's place among the peer quartiles.
-- uses: scored_listings
SELECT
    CASE
        WHEN price > model_price_p75 THEN 'above p75'
        WHEN price > model_price_median THEN 'median to p75'
        WHEN price >= model_price_p25 THEN 'p25 to median'
        WHEN price < model_price_p25 THEN 'below p25'
        ELSE 'no benchmark'
    END AS price_position,
    count(*) AS total_listings, avg(listing_days) AS average_listing_days,
    median(listing_days::DOUBLE) AS median_listing_days,
    100 * avg((listing_days > 30)::INTEGER) AS slow_moving_share_percent
FROM scored_listings
GROUP BY ALL
