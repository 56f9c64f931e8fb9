-- The share of flagged listings.
-- uses: scored_listings
SELECT count(*) AS total_clean_rows,
    sum(flagged::INTEGER)::BIGINT AS underpriced_count,
    100 * avg(flagged::INTEGER) AS underpriced_share_percent
FROM scored_listings
