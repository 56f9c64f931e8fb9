-- Every clean listing, scored against its peers.
-- uses: peer_price_percentiles
SELECT listing_id, brand, model, registration_year, vehicle_age, kilometer, mileage_band,
    mileage_band_sort, gearbox, fuel_type, damage_status, power_ps, power_band, price,
    peers.* EXCLUDE (brand, model, registration_year),
    listing_days, inventory_speed_segment, inventory_risk_segment,
    if(
        price < model_price_p25
            AND registration_year >= 2003 AND damage_status = 'No Damage' AND kilometer < 150000,
        'Underpriced Opportunity', 'Normal'
    ) AS underpriced_flag,
    ((model_price_median - price) * 10000)::BIGINT / (model_price_median * 100)::BIGINT
        AS discount_to_median_percent,
    coalesce(brand, '') || ' | ' || coalesce(model, '') AS brand_model_key
FROM clean_listings
NATURAL LEFT JOIN peer_price_percentiles AS peers
