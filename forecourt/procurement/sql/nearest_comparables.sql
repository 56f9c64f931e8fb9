-- The five closest of all undamaged peers of each flagged listing.
-- uses: scored_listings
WITH pairs AS (
    SELECT car.listing_id, car.price, peer.listing_id AS comparable_id,
        peer.price AS comparable_price, abs(car.kilometer::BIGINT - peer.kilometer) AS kilometer_gap
    FROM scored_listings AS car
    JOIN scored_listings AS peer USING (brand, model, registration_year)
    WHERE car.flagged AND peer.listing_id <> car.listing_id AND peer.damage_status = 'No Damage'
        AND peer.kilometer IS NOT NULL
)
SELECT listing_id, (row_number() OVER by_gap)::INTEGER AS comparable_rank, * EXCLUDE (listing_id)
FROM pairs
WINDOW by_gap AS (PARTITION BY listing_id ORDER BY kilometer_gap, comparable_id)
QUALIFY comparable_rank <= 5
