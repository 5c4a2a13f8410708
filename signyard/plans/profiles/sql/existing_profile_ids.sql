SELECT sheet_id, billboard_id, min(row_id) AS first_row_id, count(*) AS records
FROM site_inventory
WHERE billboard_id <> '' AND billboard_id IN (SELECT billboard_id FROM profile_store)
GROUP BY sheet_id, billboard_id
