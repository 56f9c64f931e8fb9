-- Raw rows without a realistic registration year.
-- uses: staged_rows
SELECT count(*) AS total_rows,
    sum(('registration_year' IN broken_rules)::INTEGER)::BIGINT AS invalid_registration_year_count
FROM staged_rows
WHERE origin = 'snapshot'
