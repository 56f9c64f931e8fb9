-- The six one-row reports on the raw table, side by side.
-- uses: raw_profile, invalid_price_count, invalid_year_count, invalid_power_count
-- uses: missing_categories, date_issue_counts
SELECT *
FROM raw_profile
JOIN invalid_price_count USING (total_rows)
JOIN invalid_year_count USING (total_rows)
JOIN invalid_power_count USING (total_rows)
JOIN missing_categories USING (total_rows)
JOIN date_issue_counts USING (total_rows)
