-- Supply, median price and price index by region.
-- uses: scored_listings
SELECT region_name, count(*) AS total_listings, count(*) FILTER (flagged) AS underpriced_count,
    median(price::DOUBLE) AS median_price,
    median(100 * price::DOUBLE / model_price_median) AS price_index
FROM scored_listings AS listings
LEFT JOIN postal_areas AS areas ON areas.postal_code = printf('%05d', listings.postal_code)
GROUP BY region_name
