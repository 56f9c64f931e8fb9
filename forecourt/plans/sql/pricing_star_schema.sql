-- The members of both dimensions and the facts that refer to them.
-- uses: scored_listings
SELECT 'brand_model' AS dimension, brand_model_key AS member_key,
    first(brand ORDER BY brand NULLS FIRST, model NULLS FIRST) AS brand,
    first(model ORDER BY brand NULLS FIRST, model NULLS FIRST) AS model,
    NULL::INTEGER AS sort_order, count(*) AS fact_rows,
    count(*) FILTER (flagged) AS underpriced_count
FROM scored_listings
GROUP BY brand_model_key
UNION ALL
SELECT 'mileage_band', mileage_band, NULL, NULL, mileage_band_sort, count(*),
    count(*) FILTER (flagged)
FROM scored_listings
GROUP BY mileage_band, mileage_band_sort
