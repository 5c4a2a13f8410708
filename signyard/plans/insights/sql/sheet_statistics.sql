SELECT sheet_id, count(*) AS records, count(DISTINCT locality) AS localities,
       avg(width_ft) AS mean_width_ft, avg(height_ft) AS mean_height_ft
FROM site_inventory
GROUP BY sheet_id
