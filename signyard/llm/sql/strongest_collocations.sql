-- Each language's 2,000 most tightly bound phrases, from plain counts of all runs of words.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), counts AS (
    SELECT lang, run, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(range(1, len(words) - size + 2),
                                             lambda i: words[i:i + size - 1])) AS run
          FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces))
    GROUP BY lang, run
), candidates AS (
    SELECT lang, run, f AS a FROM counts WHERE len(run) > 1 AND f >= 10
), weakest AS (
    SELECT c.lang, c.run, a, head.f AS l, tail.f AS r,
           (1000000 * a::HUGEINT * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(run))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.run = c.run[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.run = c.run[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.run ORDER BY score, k) = 1
), held AS (
    SELECT lang, unnest([run[:2], run[2:]]) AS run, a AS holder FROM candidates WHERE len(run) = 3
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM (SELECT *, array_to_string(run, ' ') AS phrase
      FROM weakest w
      ANTI JOIN held h ON h.lang = w.lang AND h.run = w.run AND 100 * holder >= 50 * a)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
