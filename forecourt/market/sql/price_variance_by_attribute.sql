-- The share of the variance of price that lies between the levels of each attribute.
-- uses: valid_listings
WITH deviations AS (
    SELECT attribute, level, price,
        avg(price) OVER (PARTITION BY attribute) AS overall_mean,
        avg(price) OVER (PARTITION BY attribute, level) AS level_mean
    FROM (SELECT * REPLACE (vehicle_age::VARCHAR AS vehicle_age) FROM valid_listings)
    UNPIVOT INCLUDE NULLS (level FOR attribute IN (
        brand, vehicle_type, gearbox, fuel_type, damage_status, mileage_band, power_band,
        vehicle_age
    ))
)
SELECT attribute, count(DISTINCT [level]) AS level_count,
    CASE WHEN min(price) < max(price)
        THEN 100 * sum((level_mean - overall_mean) ** 2) / sum((price - overall_mean) ** 2)
    END AS explained_percent
FROM deviations
GROUP BY attribute
