-- uses: geocoder_answers
WITH cached AS (
    SELECT lat, lon, 'cached' AS origin, 0 AS calls, formatted, city, area, street
    FROM geocoder_answers WHERE fetched_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, reply_id DESC) = 1
), later AS (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at, reply_id) AS n
    FROM geocoder_answers WHERE fetched_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
), tries AS (
    SELECT lat, lon, unnest([1, 2, 3, 4]) AS n
    FROM (SELECT lat, lon FROM site_inventory WHERE lat + lon IS NOT NULL
          EXCEPT SELECT lat, lon FROM cached)
)
SELECT * FROM cached
UNION ALL
SELECT lat, lon, 'resolved', n::INT, formatted, city, area, street
FROM tries LEFT JOIN later USING (lat, lon, n)
WHERE n = 4 OR coalesce(http_status, 0) NOT IN (500, 502, 503, 504)
QUALIFY n = min(n) OVER (PARTITION BY lat, lon)
