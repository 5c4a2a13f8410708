-- uses: resolve_coordinates
WITH positioned AS (
    SELECT * FROM resolve_coordinates WHERE lat + lon IS NOT NULL AND (lat <> 0 OR lon <> 0)
), readings AS (
    SELECT row_id, unnest([false, true]) AS swapped, unnest([lat, lon]) AS y,
           unnest([lon, lat]) AS x
    FROM positioned
), near AS (
    SELECT row_id, bool_or(NOT swapped) AS as_read, bool_or(swapped) AS exchanged
    FROM readings JOIN places p ON p.lat BETWEEN y - 0.003 AND y + 0.003
    WHERE abs(y) <= 90 AND abs(x) <= 180 AND abs(p.lat) <= 90 AND abs(p.lon) <= 180
      AND sin(radians(p.lat - y) / 2) ** 2
          + cos(radians(y)) * cos(radians(p.lat)) * sin(radians(p.lon - x) / 2) ** 2
          <= sin(250 / 12742000) ** 2
    GROUP BY row_id
)
SELECT row_id, upload_id, lat, lon, as_read IS TRUE AS as_read, exchanged IS TRUE AS exchanged
FROM site_rows LEFT JOIN positioned USING (row_id) LEFT JOIN near USING (row_id)
