-- Mean prices with and without damage.
-- uses: valid_listings
SELECT avg(price) FILTER (damage_status = 'No Damage') AS no_damage_avg_price,
    avg(price) FILTER (damage_status = 'Damaged') AS damaged_avg_price,
    100 - 100 * damaged_avg_price / no_damage_avg_price AS damage_penalty_percent
FROM valid_listings
