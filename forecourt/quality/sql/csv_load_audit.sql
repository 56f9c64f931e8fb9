-- The fate of each CSV file's lines.
-- uses: staged_rows
SELECT file_id, count(*) AS total_lines,
    count(*) FILTER (fate = 'skipped') AS skipped_lines,
    count(*) FILTER (fate = 'malformed') AS malformed_lines,
    count(*) FILTER (fate = 'loaded') AS loaded_rows,
    (
        SELECT count(*) FROM staged_rows
        WHERE staged_rows.file_id = csv_records.file_id AND broken_rules = []
    ) AS clean_rows,
    (21 - coalesce(len(list_intersect(first(names), [
        'datecrawled', 'datecreated', 'lastseen', 'name', 'seller', 'offertype', 'price', 'abtest',
        'vehicletype', 'yearofregistration', 'monthofregistration', 'gearbox', 'powerps', 'model',
        'brand', 'kilometer', 'fueltype', 'notrepaireddamage', 'postalcode', 'lattitude',
        'longitude'
    ])), 0))::INTEGER AS missing_columns
FROM csv_records
GROUP BY file_id
