-- Raw rows without a realistic price.
-- uses: staged_rows
SELECT count(*) AS total_rows,
    sum(('price' IN broken_rules)::INTEGER)::BIGINT AS invalid_price_count
FROM staged_rows
WHERE origin = 'snapshot'
