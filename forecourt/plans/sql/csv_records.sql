-- Every CSV line with its fields, its header's column names and its fate.
WITH split AS (
    SELECT *,
        CASE WHEN line_text <> ''
            AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+')
        THEN [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] END AS fields
    FROM listing_csv_lines
)
SELECT file_id, fields,
    [lower(trim(field, ' ')) FOR field IN first_value(fields) OVER file] AS names,
    CASE
        WHEN coalesce(line_text, '') = '' OR line_text = first_value(line_text) OVER file
            THEN 'skipped'
        WHEN len(fields) = len(first_value(fields) OVER file) THEN 'loaded'
        ELSE 'malformed'
    END AS fate
FROM split
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
