SELECT sheet_id, (row_number() OVER (PARTITION BY sheet_id ORDER BY row_id))::INT AS pos, row_id,
       billboard_id, city, location, format_type, base_rate_per_month
FROM site_inventory
QUALIFY pos <= 20
