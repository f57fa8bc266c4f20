WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
    FROM words
), repeats AS (
    SELECT doc, place, word,
        place + 35 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS is_repeated
    FROM windows
), kept AS (
    SELECT doc, place, word
    FROM repeats
    QUALIFY NOT bool_or(is_repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING)
), texts AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split
LEFT JOIN texts USING (doc)
