-- Every document's words that lie in a ten-word window of a benchmark item, by comparing all runs.
WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL SELECT NULL, item_id::TEXT, true, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest(list_transform(range(1, len(words) - least(len(words), 10) + 2),
                                 lambda i: words[i:i + 9])) AS run
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT doc_id, pos, list(word) OVER (PARTITION BY doc_id ORDER BY pos
                                         ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS pos
          FROM texts WHERE NOT is_item)
), hits AS (
    SELECT doc_id, item_id, unnest(range(pos, pos + width)) AS hit
    FROM (SELECT doc_id, pos, ahead, unnest((SELECT list(DISTINCT width) FROM windows)) AS length
          FROM runs)
    JOIN windows ON run = ahead[:length] AND width = length
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
