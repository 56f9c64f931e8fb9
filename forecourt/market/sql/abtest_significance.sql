-- Welch's t between the test and the control group.
-- uses: valid_listings
WITH samples AS (
    SELECT metric,
        if(abtest = 'test', if(metric = 'price', price, listing_days), NULL) AS test,
        if(abtest = 'control', if(metric = 'price', price, listing_days), NULL) AS control
    FROM (VALUES ('price'), ('listing_days')) AS metrics (metric)
    LEFT JOIN valid_listings ON true
)
SELECT metric, count(test) AS test_count, count(control) AS control_count,
    avg(test) AS test_mean, avg(control) AS control_mean,
    sqrt(var_samp(test) / test_count + var_samp(control) / control_count) AS standard_error,
    (test_mean - control_mean) / nullif(standard_error, 0) AS welch_t
FROM samples
GROUP BY metric
