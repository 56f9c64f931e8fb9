-- The ten well-supplied models that stay online longest.
-- uses: model_figures
SELECT *
FROM model_figures
WHERE total_listings >= 100
ORDER BY average_listing_days DESC, brand, model
LIMIT 10
