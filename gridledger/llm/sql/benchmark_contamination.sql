WITH texts AS (
    SELECT NULL AS item_id, doc_id, row_number() OVER () AS doc, text FROM documents
    UNION ALL
    SELECT item_id, NULL, NULL, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT item_id, doc_id, doc,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[n:n + 12], ' ')
                   FOR n IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM worded
    WHERE doc IS NULL AND len(words) > 0
), runs AS (
    SELECT doc, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([array_to_string(words[n:n + size - 1], ' ')
                   FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE doc IS NOT NULL
), hit_words AS (
    SELECT doc, item_id::VARCHAR AS item, unnest(range(first_word, first_word + size)) AS word
    FROM runs JOIN windows USING (phrase)
), hits AS (
    SELECT doc, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc)
WHERE doc IS NOT NULL
