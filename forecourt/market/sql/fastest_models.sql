-- The ten well-supplied models that go offline soonest.
-- uses: model_figures
SELECT *
FROM model_figures
WHERE total_listings >= 100
ORDER BY average_listing_days, brand, model
LIMIT 10
