WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT kind, id, row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT *, row_number() OVER () AS row_no FROM split)
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), hits AS (
    SELECT d.id AS doc_id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + len(i.run))) AS place
    FROM ahead d JOIN ahead i ON d.word = i.word AND d.run[:len(i.run)] = i.run
    WHERE d.kind = 'document' AND i.kind = 'item' AND len(i.run) = least(10, i.n_words)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals ON id = totals.doc_id
WHERE kind = 'document'
