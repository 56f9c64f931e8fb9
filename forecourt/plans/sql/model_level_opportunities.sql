-- The opportunity table, scored again with all years of a model as peers.
-- uses: procurement_opportunities
WITH pooled AS (
    SELECT brand, model, count(*) AS size,
        floor(quantile_cont((price * 100)::BIGINT, 0.25) + 0.5)::BIGINT * 0.01 AS p25,
        floor(quantile_cont((price * 100)::BIGINT, 0.5) + 0.5)::BIGINT * 0.01 AS p50,
        floor(quantile_cont((price * 100)::BIGINT, 0.75) + 0.5)::BIGINT * 0.01 AS p75
    FROM named_listings
    GROUP BY ALL
)
SELECT scored.* REPLACE (
    p25 AS model_price_p25,
    p50 AS model_price_median,
    p75 AS model_price_p75,
    size AS peer_group_size,
    if(
        price < p25
            AND registration_year >= 2003 AND damage_status = 'No Damage' AND kilometer < 150000,
        'Underpriced Opportunity', 'Normal'
    ) AS underpriced_flag,
    100 * (p50 - price) / p50 AS discount_to_median_percent
)
FROM procurement_opportunities AS scored
LEFT JOIN pooled USING (brand, model)
