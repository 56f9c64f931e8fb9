-- Every clean listing with the size of its peer group.
-- uses: procurement_opportunities
SELECT listing_id, brand, model, registration_year, price, kilometer, listing_days, damage_status,
    peer_group_size
FROM procurement_opportunities
