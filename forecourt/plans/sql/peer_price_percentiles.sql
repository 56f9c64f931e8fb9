-- Quartiles per brand, model and year, interpolated in cents and rounded half up.
-- uses: named_listings
SELECT brand, model, registration_year,
    floor(quantile_cont((price * 100)::BIGINT, 0.25) + 0.5)::BIGINT * 0.01 AS model_price_p25,
    floor(quantile_cont((price * 100)::BIGINT, 0.5) + 0.5)::BIGINT * 0.01 AS model_price_median,
    floor(quantile_cont((price * 100)::BIGINT, 0.75) + 0.5)::BIGINT * 0.01 AS model_price_p75,
    count(*) AS peer_group_size
FROM named_listings
GROUP BY ALL
