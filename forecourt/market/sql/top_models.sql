-- The ten most listed models.
-- uses: model_figures
SELECT brand, model, total_listings, average_price, average_listing_days
FROM model_figures
ORDER BY total_listings DESC, brand, model
LIMIT 10
