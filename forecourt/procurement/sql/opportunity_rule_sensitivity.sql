-- Every listing tested against each of the 81 settings. The small margin in the rounding absorbs
-- the error of a tenth in binary.
-- uses: named_listings
WITH thresholds AS (
    SELECT brand, model, registration_year, count(*) AS size, unnest([10, 25, 50]) AS percentile,
        floor(unnest(quantile_cont((price * 100)::BIGINT, [0.1, 0.25, 0.5])) + 0.5001) AS cents
    FROM named_listings
    GROUP BY brand, model, registration_year
),
cheap AS (
    SELECT * FROM named_listings NATURAL JOIN thresholds
    WHERE damage_status = 'No Damage' AND price * 100 < cents
)
SELECT price_percentile, min_year, kilometer_limit, min_peers,
    count(listing_id) AS underpriced_count,
    100 * count(listing_id) / (SELECT nullif(count(*), 0) FROM clean_listings)
        AS underpriced_share_percent
FROM unnest([10, 25, 50]) AS percentiles (price_percentile)
CROSS JOIN unnest([2000, 2003, 2008]) AS years (min_year)
CROSS JOIN unnest([100000, 150000, 200000]) AS mileages (kilometer_limit)
CROSS JOIN unnest([1, 5, 30]) AS sizes (min_peers)
LEFT JOIN cheap
    ON percentile = price_percentile AND registration_year >= min_year
    AND kilometer < kilometer_limit AND size >= min_peers
GROUP BY price_percentile, min_year, kilometer_limit, min_peers
