WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), places AS MATERIALIZED (
    SELECT text_no, is_item, id, n_words, place, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT text_no, is_item, id, len(words) AS n_words, unnest(words) AS word,
            unnest(range(len(words))) AS place
        FROM split
    )
), windows AS (
    SELECT id AS item_id, ahead AS phrase
    FROM places
    WHERE is_item AND len(ahead) = least(n_words, 10)
), hits AS (
    SELECT text_no, item_id, unnest(range(place, place + width)) AS hit
    FROM places
    JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(ahead)
    JOIN windows ON phrase = ahead[:width]
    WHERE NOT is_item
), totals AS (
    SELECT text_no, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits
    GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM split
LEFT JOIN totals USING (text_no)
WHERE NOT is_item
