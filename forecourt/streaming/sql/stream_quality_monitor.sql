-- The faults of the feed's distinct sightings by the hour in which they were sent.
-- uses: staged_rows
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS total_rows,
    count(*) - count(ad_id) AS missing_ad_count,
    count(*) FILTER ('price' IN broken_rules) AS invalid_price_count,
    count(*) FILTER ('registration_year' IN broken_rules) AS invalid_registration_year_count,
    count(*) FILTER ('power' IN broken_rules) AS invalid_power_count,
    count(*) FILTER (list_has_any(broken_rules, ['date_created', 'last_seen', 'date_order']))
        AS date_issue_count,
    count(*) FILTER (broken_rules <> []) AS rejected_count
FROM staged_rows
WHERE origin = 'feed'
GROUP BY hour_start
