-- Listings without a benchmark.
-- uses: scored_listings
SELECT count(*) - count(model_price_median) AS listings_without_percentile_benchmark
FROM scored_listings
