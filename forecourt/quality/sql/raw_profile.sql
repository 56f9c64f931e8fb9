-- Size, distinct titles, and the extremes and means of the raw numbers.
WITH numbers AS (
    SELECT name,
        [
            if(regexp_full_match(t, ' *[+-]?\d+ *'), try_cast(t AS BIGINT), NULL)
            FOR t IN [price, kilometer, powerps, yearofregistration]
        ] AS whole,
        [
            if(
                regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
                try_cast(trim(t, ' ') AS DECIMAL(18, 2)), NULL
            )
            FOR t IN [price, kilometer, powerps]
        ] AS exact
    FROM raw_used_car_listings
)
SELECT count(*) AS total_rows, count(DISTINCT name) AS distinct_listing_names,
    min(whole[1]) AS min_price, max(whole[1]) AS max_price, avg(exact[1]) AS avg_price,
    min(try_cast(whole[4] AS INTEGER)) AS min_registration_year,
    max(try_cast(whole[4] AS INTEGER)) AS max_registration_year,
    min(whole[2]) AS min_kilometer, max(whole[2]) AS max_kilometer, avg(exact[2]) AS avg_kilometer,
    min(whole[3]) AS min_power_ps, max(whole[3]) AS max_power_ps, avg(exact[3]) AS avg_power_ps
FROM numbers
