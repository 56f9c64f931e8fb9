-- Each listing's narrowest group of at least ten, or else the market.
-- uses: clean_listings
WITH memberships AS (
    SELECT listing_id, price, depth, [brand, model, registration_year::VARCHAR][:depth] AS path
    FROM clean_listings, range(4) AS depths (depth)
),
benchmarks AS (
    SELECT path, count(*) AS benchmark_size,
        floor(quantile_cont((price * 100)::BIGINT, 0.25) + 0.5)::BIGINT * 0.01 AS benchmark_p25,
        floor(quantile_cont((price * 100)::BIGINT, 0.5) + 0.5)::BIGINT * 0.01 AS benchmark_median
    FROM memberships
    WHERE list_count(path) = depth
    GROUP BY path
)
SELECT listing_id, price, ['market', 'brand', 'model', 'year'][depth + 1] AS benchmark_level,
    benchmark_size, benchmark_p25, benchmark_median,
    100 * (benchmark_median - price) / benchmark_median AS discount_to_median_percent
FROM memberships
JOIN benchmarks USING (path)
WHERE benchmark_size >= 10 OR depth = 0
QUALIFY depth = max(depth) OVER (PARTITION BY listing_id)
