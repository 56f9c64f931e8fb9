-- Supply, median price and price index by week of creation.
-- uses: scored_listings
SELECT date_trunc('week', date_created)::DATE AS week_start, count(*) AS total_listings,
    count(*) FILTER (flagged) AS underpriced_count,
    median(price::DOUBLE) AS median_price,
    median(100 * price::DOUBLE / model_price_median) AS price_index
FROM scored_listings
GROUP BY week_start
