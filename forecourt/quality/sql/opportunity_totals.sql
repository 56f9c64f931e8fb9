-- The totals of the opportunity table.
-- uses: scored_listings
SELECT count(*) AS total_clean_rows,
    sum(flagged::INTEGER)::BIGINT AS underpriced_count,
    avg(price) AS average_price,
    avg(listing_days) AS average_listing_days
FROM scored_listings
