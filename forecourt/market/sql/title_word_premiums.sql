-- uses: clean_listings, procurement_opportunities
WITH mentions AS (
    SELECT DISTINCT listing_id, lower(word) AS word
    FROM (
        SELECT listing_id, unnest(regexp_extract_all(name, '[\p{L}\p{Nd}]+')) AS word
        FROM clean_listings
    )
)
SELECT word, count(*) AS total_listings,
       count(*) FILTER (underpriced_flag <> 'Normal') AS underpriced_count,
       median(100 * price::DOUBLE / model_price_median::DOUBLE) AS price_index,
       avg(listing_days) AS average_listing_days
FROM mentions JOIN procurement_opportunities USING (listing_id)
WHERE model_price_median IS NOT NULL
GROUP BY word
HAVING count(*) >= 100
