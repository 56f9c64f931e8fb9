-- Raw rows whose dates give no usable duration.
-- uses: typed_listings
SELECT count(*) AS total_rows,
    sum((date_created IS NULL)::INTEGER)::BIGINT AS invalid_date_created_count,
    sum((last_seen IS NULL)::INTEGER)::BIGINT AS invalid_last_seen_count,
    sum(if(last_seen::DATE < date_created::DATE, 1, 0))::BIGINT AS negative_duration_count,
    sum(if(last_seen::DATE >= date_created::DATE, 0, 1))::BIGINT AS any_date_issue_count
FROM typed_listings
