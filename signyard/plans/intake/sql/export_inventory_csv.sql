-- A round trip through CSV loses nothing but the difference between '' and null.
SELECT row_id, sheet_id, nullif(billboard_id, '') AS billboard_id, lat, lon, width_ft, height_ft,
       frequency_per_minute, quantity, base_rate_per_month, card_rate_per_month,
       base_rate_per_unit, card_rate_per_unit, nullif(city, '') AS city, nullif(area, '') AS area,
       nullif(district, '') AS district, nullif(location, '') AS location,
       nullif(locality, '') AS locality, nullif(format_type, '') AS format_type,
       nullif(lighting_type, '') AS lighting_type, nullif(image_urls, '') AS image_urls
FROM site_inventory
