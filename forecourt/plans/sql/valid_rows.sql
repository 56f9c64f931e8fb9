-- The staged rows that break no rule, with their labels and segments.
-- uses: staged_rows, code_labels, segment_bands
WITH kept AS (
    SELECT staged_rows.* EXCLUDE (original, file_id, broken_rules)
        REPLACE (
            coalesce(gear.label, gearbox_raw, 'Unknown') AS gearbox_raw,
            coalesce(fuel.label, fuel_type_raw, 'Unknown') AS fuel_type_raw,
            coalesce(damage.label, damage_status_raw, 'Unknown') AS damage_status_raw
        ),
        (2016 - registration_year)::INTEGER AS vehicle_age,
        (last_seen::DATE - date_created::DATE)::INTEGER AS listing_days
    FROM staged_rows
    LEFT JOIN code_labels AS gear ON gear.attribute = 'gearbox' AND gear.code = lower(gearbox_raw)
    LEFT JOIN code_labels AS fuel
        ON fuel.attribute = 'fuel_type' AND fuel.code = lower(fuel_type_raw)
    LEFT JOIN code_labels AS damage
        ON damage.attribute = 'damage_status' AND damage.code = lower(damage_status_raw)
    WHERE broken_rules = []
)
SELECT
    kept.* RENAME (
        gearbox_raw AS gearbox, fuel_type_raw AS fuel_type, damage_status_raw AS damage_status
    ),
    mileage.label AS mileage_band, mileage.place AS mileage_band_sort, power.label AS power_band,
    speed.label AS inventory_speed_segment,
    if(
        listing_days > 30,
        if(kilometer >= 150000, 'High Risk', 'Slow Moving Risk'),
        if(kilometer >= 150000, 'High Mileage Risk', 'Normal')
    ) AS inventory_risk_segment
FROM kept
JOIN segment_bands AS mileage ON mileage.measure = 'mileage'
    AND coalesce(kilometer, 150000) BETWEEN mileage.lowest AND mileage.highest
JOIN segment_bands AS power ON power.measure = 'power'
    AND power_ps BETWEEN power.lowest AND power.highest
JOIN segment_bands AS speed ON speed.measure = 'speed'
    AND listing_days BETWEEN speed.lowest AND speed.highest
