-- Connected dense grid cells, found by listing all the cells that each cell can reach.
-- uses: valid_listings
WITH RECURSIVE cells AS (
    SELECT [floor(latitude * 8)::INTEGER, floor(longitude * 8)::INTEGER] AS cell,
        count(*) AS listings, sum(price) AS prices
    FROM valid_listings
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
),
dense AS (SELECT * FROM cells WHERE listings >= (SELECT avg(listings) FROM cells)),
reach AS (
    SELECT cell, cell AS reached FROM dense
    UNION
    SELECT reach.cell, dense.cell
    FROM reach
    JOIN dense ON abs(dense.cell[1] - reached[1]) <= 1 AND abs(dense.cell[2] - reached[2]) <= 1
)
SELECT origin[1] AS lat_cell, origin[2] AS lon_cell, count(*) AS cell_count,
    sum(listings)::BIGINT AS total_listings, sum(prices) / sum(listings) AS average_price
FROM dense
JOIN (SELECT cell, min(reached) AS origin FROM reach GROUP BY cell) USING (cell)
GROUP BY origin
