-- Spellings of a model that differ from its most common one in case or white space.
-- uses: model_figures
SELECT brand, model, total_listings,
    first_value(brand) OVER spellings AS usual_brand,
    first_value(model) OVER spellings AS usual_model,
    first_value(total_listings) OVER spellings AS usual_listings
FROM model_figures
WINDOW spellings AS (
    PARTITION BY [
        translate(
            regexp_replace(part, '[\s\v\pZ]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )
        FOR part IN [brand, model]
    ]
    ORDER BY total_listings DESC, brand, model
)
QUALIFY row_number() OVER spellings > 1
