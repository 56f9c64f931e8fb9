-- Raw rows by their combination of faults.
-- uses: staged_rows
SELECT 'price' IN broken_rules AS bad_price, 'registration_year' IN broken_rules AS bad_year,
    'power' IN broken_rules AS bad_power,
    list_has_any(broken_rules, ['date_created', 'last_seen', 'date_order']) AS bad_dates,
    count(*) AS total_rows,
    100 * count(*) / (SELECT count(*) FROM raw_used_car_listings) AS row_share_percent
FROM staged_rows
WHERE origin = 'snapshot'
GROUP BY 1, 2, 3, 4
