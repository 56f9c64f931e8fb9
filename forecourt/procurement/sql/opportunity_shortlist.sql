-- The ten most discounted flagged listings of each brand.
-- uses: scored_listings
SELECT brand, (row_number() OVER by_discount)::INTEGER AS shortlist_rank, listing_id, model,
    registration_year, kilometer, price, model_price_median, peer_group_size,
    discount_to_median_percent
FROM scored_listings
WHERE flagged
WINDOW by_discount AS (PARTITION BY brand ORDER BY discount_to_median_percent DESC, listing_id)
QUALIFY shortlist_rank <= 10
