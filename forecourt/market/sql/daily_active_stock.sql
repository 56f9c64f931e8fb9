-- Each brand's stock on the days it changed, by looking at every listing for every day.
-- uses: valid_listings
WITH days AS (
    SELECT DISTINCT brand, unnest([date_created::DATE, last_seen::DATE]) AS stock_date
    FROM valid_listings
)
SELECT days.brand, stock_date,
    count(*) FILTER (date_created::DATE = stock_date) AS new_listings,
    count(*) FILTER (last_seen::DATE = stock_date) AS ended_listings,
    count(*) AS active_listings, avg(price) AS average_active_price
FROM days
JOIN valid_listings AS listings
    ON listings.brand IS NOT DISTINCT FROM days.brand
    AND stock_date BETWEEN date_created::DATE AND last_seen::DATE
GROUP BY days.brand, stock_date
