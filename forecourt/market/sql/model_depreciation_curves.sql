-- Each model's median price along its ages.
-- uses: peer_price_percentiles
SELECT brand, model, vehicle_age, peer_group_size, model_price_median,
    100 * model_price_median / first_value(model_price_median) OVER ages AS retained_percent,
    lag(vehicle_age) OVER ages AS previous_age,
    (lag(model_price_median) OVER ages - model_price_median) / (vehicle_age - previous_age)
        AS yearly_drop
FROM (SELECT *, 2016 - registration_year AS vehicle_age FROM peer_price_percentiles)
WINDOW ages AS (PARTITION BY brand, model ORDER BY vehicle_age)
