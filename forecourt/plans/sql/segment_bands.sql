-- The mileage, power and speed bands, with both ends included.
SELECT * FROM (VALUES
    ('mileage', 1, 'Under 50K', -2147483648, 49999),
    ('mileage', 2, '50K-100K', 50000, 99999),
    ('mileage', 3, '100K-150K', 100000, 149999),
    ('mileage', 4, '150K+', 150000, 2147483647),
    ('power', 1, 'Low Power', 30, 74),
    ('power', 2, 'Standard', 75, 149),
    ('power', 3, 'Performance', 150, 249),
    ('power', 4, 'High Performance', 250, 700),
    ('speed', 1, 'Fast Moving', 0, 6),
    ('speed', 2, 'Normal', 7, 30),
    ('speed', 3, 'Slow Moving', 31, 2147483647)
) AS bands (measure, place, label, lowest, highest)
