SELECT row_id, sheet_id, lat AS latitude, lon AS longitude
FROM site_inventory
WHERE lat IS NOT NULL AND lon IS NOT NULL
