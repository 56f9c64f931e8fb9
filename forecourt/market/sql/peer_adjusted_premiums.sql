-- Damage penalty and automatic premium inside peer groups, averaged per brand.
-- uses: named_listings
WITH gaps AS (
    SELECT brand, 'damage' AS comparison, count(*) AS weight,
        1 - avg(price) FILTER (damage_status = 'Damaged')
            / avg(price) FILTER (damage_status = 'No Damage') AS gap
    FROM named_listings
    WHERE damage_status IN ('Damaged', 'No Damage')
    GROUP BY brand, model, registration_year
    UNION ALL
    SELECT brand, 'gearbox', count(*),
        avg(price) FILTER (gearbox = 'Automatic') / avg(price) FILTER (gearbox = 'Manual') - 1
    FROM named_listings
    WHERE gearbox IN ('Automatic', 'Manual')
    GROUP BY brand, model, registration_year
)
SELECT brand, comparison, count(*) AS peer_groups, sum(weight)::BIGINT AS compared_listings,
    100 * sum(gap * weight) / sum(weight) AS adjusted_percent
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
