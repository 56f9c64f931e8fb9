-- The flagged listings.
-- uses: scored_listings
SELECT listing_id, underpriced_flag, brand, model, registration_year, price, model_price_median,
    listing_days
FROM scored_listings
WHERE flagged
