-- Each peer group's prices, filtered again and again until nothing changes.
-- uses: named_listings
WITH RECURSIVE passes AS (
    SELECT brand, model, registration_year, 0 AS trim_rounds, count(*) AS size,
        list((price * 100)::BIGINT) AS kept
    FROM named_listings
    GROUP BY brand, model, registration_year
    UNION ALL
    SELECT brand, model, registration_year, trim_rounds + 1, size,
        [cents FOR cents IN kept IF cents BETWEEN low AND high]
    FROM (
        SELECT *,
            list_aggregate(kept, 'quantile_cont', 0.25) AS p25,
            list_aggregate(kept, 'quantile_cont', 0.75) AS p75,
            p25 - 1.5 * (p75 - p25) AS low, p75 + 1.5 * (p75 - p25) AS high
        FROM passes
    )
    WHERE list_min(kept) < low OR list_max(kept) > high
)
SELECT brand, model, registration_year, trim_rounds, len(kept) AS kept_count,
    size - len(kept) AS removed_count, list_min(kept) * 0.01 AS min_kept_price,
    list_max(kept) * 0.01 AS max_kept_price, list_avg(kept) / 100 AS average_kept_price
FROM passes
QUALIFY trim_rounds = max(trim_rounds) OVER (PARTITION BY brand, model, registration_year)
