-- Listings by which of the two peer definitions flags them.
-- uses: scored_listings, model_level_opportunities
SELECT registration_year,
    count(*) FILTER (flagged AND pooled) AS flagged_both,
    count(*) FILTER (flagged AND NOT pooled) AS flagged_year_aware_only,
    count(*) FILTER (pooled AND NOT flagged) AS flagged_model_level_only,
    count(*) FILTER (NOT (flagged OR pooled)) AS flagged_neither
FROM scored_listings
JOIN (SELECT listing_id, underpriced_flag <> 'Normal' AS pooled FROM model_level_opportunities)
    USING (listing_id)
GROUP BY registration_year
