-- The snapshot's rows that break a rule.
-- uses: staged_rows
SELECT unnest(original), array_to_string(broken_rules, ',') AS reject_reasons
FROM staged_rows
WHERE origin = 'snapshot' AND broken_rules <> []
