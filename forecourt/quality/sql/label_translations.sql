-- Each code that occurs, with its label.
-- uses: typed_listings, code_labels
WITH codes AS (
    SELECT unnest(['gearbox', 'fuel_type', 'damage_status']) AS attribute,
        unnest([gearbox_raw, fuel_type_raw, damage_status_raw]) AS raw_value
    FROM typed_listings
)
SELECT codes.attribute, raw_value, coalesce(known.label, raw_value, 'Unknown') AS label,
    known.label IS NULL AND raw_value IS NOT NULL AS passed_through, count(*) AS total_rows
FROM codes
LEFT JOIN code_labels AS known ON known.attribute = codes.attribute AND code = lower(raw_value)
GROUP BY ALL
