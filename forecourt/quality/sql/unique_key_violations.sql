-- Values of the five numbering columns that several listings share.
-- uses: valid_listings
SELECT date_crawled, name, price, registration_year, postal_code,
    count(*) AS row_count,
    count(DISTINCT valid_listings) AS distinct_rows
FROM valid_listings
GROUP BY date_crawled, name, price, registration_year, postal_code
HAVING count(*) > 1
