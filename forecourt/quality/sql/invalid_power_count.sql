-- Raw rows without a realistic engine power.
-- uses: staged_rows
SELECT count(*) AS total_rows,
    sum(('power' IN broken_rules)::INTEGER)::BIGINT AS invalid_power_count
FROM staged_rows
WHERE origin = 'snapshot'
