WITH versions AS (
    SELECT billboard_id, computed_at, profile,
           last(row_id ORDER BY received_at, row_id) AS newest,
           last(row_id ORDER BY received_at, row_id) FILTER (received_at <= computed_at) AS basis
    FROM profile_store JOIN site_inventory USING (billboard_id)
    WHERE billboard_id <> ''
    GROUP BY ALL
), compared AS (
    SELECT v.*, n.sheet_id, list_filter([
               if(n.lat IS DISTINCT FROM b.lat, 'lat', NULL),
               if(n.lon IS DISTINCT FROM b.lon, 'lon', NULL),
               if(n.width_ft IS DISTINCT FROM b.width_ft, 'width_ft', NULL),
               if(n.height_ft IS DISTINCT FROM b.height_ft, 'height_ft', NULL),
               if(n.frequency_per_minute IS DISTINCT FROM b.frequency_per_minute,
                  'frequency_per_minute', NULL),
               if(n.quantity IS DISTINCT FROM b.quantity, 'quantity', NULL),
               if(n.locality IS DISTINCT FROM b.locality, 'locality', NULL),
               if(n.format_type IS DISTINCT FROM b.format_type, 'format_type', NULL),
               if(n.lighting_type IS DISTINCT FROM b.lighting_type, 'lighting_type', NULL),
               if(n.image_urls IS DISTINCT FROM b.image_urls, 'image_urls', NULL)
           ], lambda name: name IS NOT NULL AND basis IS NOT NULL) AS changed_fields
    FROM versions v
    JOIN site_inventory n ON n.row_id = newest
    LEFT JOIN site_inventory b ON b.row_id = basis
)
SELECT billboard_id, computed_at, newest AS row_id, sheet_id,
       CASE WHEN profile IS NULL THEN 'empty'
            WHEN len(changed_fields) > 0 THEN 'site_changed' END AS reason,
       changed_fields
FROM compared
WHERE reason IS NOT NULL
