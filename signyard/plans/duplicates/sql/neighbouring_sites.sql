-- uses: assign_categories
-- Both orders of every two rows of one format within 25 metres, and each such row with itself.
WITH placed AS (
    SELECT row_id, sheet_id, billboard_id, format_key, lat, lon
    FROM site_inventory JOIN assign_categories USING (row_id)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0) AND format_key <> ''
)
SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, a.format_key,
       12742000 * asin(sqrt(least(1, abs(
           sin(radians(a.lat - b.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2
       )))) AS distance_m,
       (a.sheet_id = b.sheet_id OR a.billboard_id = b.billboard_id) IS TRUE AS is_known
FROM placed a
JOIN placed b ON a.format_key = b.format_key AND b.lat BETWEEN a.lat - 0.0003 AND a.lat + 0.0003
WHERE distance_m <= 25
