-- The marketplace's German codes and their English labels.
SELECT * FROM (VALUES
    ('gearbox', 'manuell', 'Manual'),
    ('gearbox', 'automatik', 'Automatic'),
    ('fuel_type', 'benzin', 'Petrol'),
    ('fuel_type', 'diesel', 'Diesel'),
    ('fuel_type', 'lpg', 'LPG'),
    ('fuel_type', 'cng', 'CNG'),
    ('fuel_type', 'hybrid', 'Hybrid'),
    ('fuel_type', 'elektro', 'Electric'),
    ('fuel_type', 'andere', 'Other'),
    ('damage_status', 'ja', 'Damaged'),
    ('damage_status', 'nein', 'No Damage')
) AS codes (attribute, code, label)
