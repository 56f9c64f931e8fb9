-- Each flagged listing against every peer within 50 km, by the spherical law of cosines.
-- uses: scored_listings
WITH located AS (
    SELECT *, radians(latitude) AS north, radians(longitude) AS east
    FROM scored_listings
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
pairs AS (
    SELECT car.listing_id, car.price,
        if(peer.listing_id <> car.listing_id, peer.price, NULL) AS peer_price
    FROM located AS car
    JOIN located AS peer USING (brand, model, registration_year)
    WHERE car.flagged AND sin(car.north) * sin(peer.north)
        + cos(car.north) * cos(peer.north) * cos(car.east - peer.east) >= cos(50 / 6371)
)
SELECT listing_id, price, count(peer_price) AS local_peers, avg(peer_price) AS local_average_price,
    count(*) FILTER (peer_price < price) AS cheaper_local_peers
FROM pairs
GROUP BY listing_id, price
