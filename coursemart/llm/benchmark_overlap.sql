WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME SELECT *, true AS is_item FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, words[start:start + 12] AS phrase
    FROM texts, unnest(range(1, greatest(len(words) - 11, 2))) starts (start)
    WHERE is_item AND len(words) > 0
), places AS (
    SELECT doc_id, start, size, words[start:start + size - 1] AS phrase
    FROM texts, (SELECT DISTINCT len(phrase) AS size FROM windows),
         unnest(range(1, len(words) - size + 2)) starts (start)
    WHERE is_item IS NULL
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS position
    FROM places JOIN windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE is_item IS NULL
GROUP BY doc_id, n_words
