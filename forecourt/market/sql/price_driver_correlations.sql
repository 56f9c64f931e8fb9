-- Pearson and Spearman correlations with price, ranking every listing.
-- uses: valid_listings
WITH names AS (SELECT unnest(['vehicle_age', 'kilometer', 'power_ps', 'listing_days']) AS driver),
ranked AS (
    SELECT driver, level, price::DOUBLE AS price,
        rank() OVER (PARTITION BY driver ORDER BY level)
            + count(*) OVER (PARTITION BY driver, level) / 2 AS level_rank,
        rank() OVER (PARTITION BY driver ORDER BY price)
            + count(*) OVER (PARTITION BY driver, price) / 2 AS price_rank
    FROM valid_listings
    UNPIVOT (level FOR driver IN (vehicle_age, kilometer, power_ps, listing_days))
)
SELECT driver, count(level) AS pair_count,
    nullif(corr(level, price), 'nan') AS pearson,
    nullif(corr(level_rank, price_rank), 'nan') AS spearman
FROM names
LEFT JOIN ranked USING (driver)
GROUP BY driver
