-- Every text row of the snapshot, the feed and the CSV files, typed and judged once for the
-- statements that build on it.
-- uses: load_listing_csv
WITH texts AS (
    SELECT 'snapshot' AS origin, raw AS original, * FROM raw_used_car_listings AS raw
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS origin, * FROM listing_recrawls
    UNION ALL BY NAME
    SELECT 'csv' AS origin, * FROM load_listing_csv
),
parsed AS (
    SELECT origin, original, file_id, sighting_id, ad_id, sent_at,
        [
            CASE WHEN regexp_full_match(
                t, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)? *'
            ) AND NOT starts_with(trim(t, ' '), '0000')
            THEN date_trunc('second', try_cast(trim(t, ' ') AS TIMESTAMP) + INTERVAL '0.5 second')
            END
            FOR t IN [datecrawled, datecreated, lastseen]
        ] AS times,
        [
            CASE WHEN regexp_full_match(t, ' *[+-]?\d+ *') THEN try_cast(t AS INTEGER) END
            FOR t IN [yearofregistration, monthofregistration, powerps, kilometer, postalcode]
        ] AS integers,
        [
            CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(t AS DOUBLE)) THEN trim(t, ' ') END
            FOR t IN [price, lattitude, longitude]
        ] AS numbers,
        [
            nullif(trim(t, ' '), '')
            FOR t IN [
                name, seller, offertype, abtest, vehicletype, gearbox, model, brand, fueltype,
                notrepaireddamage
            ]
        ] AS words
    FROM texts
),
named AS (
    SELECT * EXCLUDE (times, integers, numbers, words),
        times[1] AS date_crawled, times[2] AS date_created, times[3] AS last_seen,
        words[1] AS name, words[2] AS seller, words[3] AS offer_type,
        try_cast(numbers[1] AS DECIMAL(18, 2)) AS price, words[4] AS abtest,
        words[5] AS vehicle_type, integers[1] AS registration_year,
        integers[2] AS registration_month, words[6] AS gearbox_raw, integers[3] AS power_ps,
        words[7] AS model, words[8] AS brand, integers[4] AS kilometer, words[9] AS fuel_type_raw,
        words[10] AS damage_status_raw, integers[5] AS postal_code,
        numbers[2]::DOUBLE AS latitude, numbers[3]::DOUBLE AS longitude
    FROM parsed
)
SELECT *,
    [
        rule FOR rule IN [
            if(price >= 100 AND price <= 100000, NULL, 'price'),
            if(registration_year >= 1900 AND registration_year <= 2016, NULL, 'registration_year'),
            if(power_ps >= 30 AND power_ps <= 700, NULL, 'power'),
            if(date_created IS NULL, 'date_created', NULL),
            if(last_seen IS NULL, 'last_seen', NULL),
            if(last_seen::DATE < date_created::DATE, 'date_order', NULL)
        ] IF rule IS NOT NULL
    ] AS broken_rules
FROM named
