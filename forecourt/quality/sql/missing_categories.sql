-- Raw rows that leave a category blank.
-- uses: typed_listings
SELECT count(*) AS total_rows,
    sum((brand IS NULL)::INTEGER)::BIGINT AS missing_brand,
    sum((model IS NULL)::INTEGER)::BIGINT AS missing_model,
    sum((vehicle_type IS NULL)::INTEGER)::BIGINT AS missing_vehicle_type,
    sum((gearbox_raw IS NULL)::INTEGER)::BIGINT AS missing_gearbox,
    sum((fuel_type_raw IS NULL)::INTEGER)::BIGINT AS missing_fuel_type,
    sum((damage_status_raw IS NULL)::INTEGER)::BIGINT AS missing_damage_status
FROM typed_listings
