-- Every document's importance weight against the benchmark, by single words, and its rank if drawn.
-- DuckDB has no CRC-32, so it is worked out bit by bit for each distinct word.
WITH words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents
          UNION ALL SELECT NULL, true, text FROM benchmark)
), buckets AS (
    SELECT word, xor(list_reduce(
               flatten(list_transform(regexp_extract_all(hex(word), '..'),
                       lambda byte: list_transform(range(8), lambda b: ('0x' || byte)::BIGINT >> b))),
               lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384),
               4294967295), 4294967295) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words)
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)
                                   / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM (SELECT bucket, count(*) FILTER (is_target)::DOUBLE AS t,
                 count(*) FILTER (NOT is_target)::DOUBLE AS s
          FROM words JOIN buckets USING (word) GROUP BY bucket)
), scores AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT
               AS score
    FROM documents
    LEFT JOIN (FROM words JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, n_features, weight, score,
       if(n_features >= 20 AND place <= 10 * eligible // 100, place, NULL) AS rank,
       n_features AS n_words
FROM (SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
             count(*) FILTER (n_features >= 20) OVER () AS eligible
      FROM scores)
