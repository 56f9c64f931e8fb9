-- The clean listings with all their columns, their scores, and the flag as a boolean.
-- uses: procurement_opportunities
SELECT clean_listings.*, model_price_p25, model_price_median, model_price_p75, peer_group_size,
    discount_to_median_percent, brand_model_key, underpriced_flag,
    underpriced_flag <> 'Normal' AS flagged
FROM clean_listings
JOIN procurement_opportunities USING (listing_id)
