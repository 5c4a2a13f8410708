-- uses: upload_series, clean_inventory
SELECT vendor_id, file_name, billboard_id, upload_id, version, row_id, lat, lon, format_type,
       width_ft, height_ft, base_rate_per_month
FROM clean_inventory JOIN upload_series USING (upload_id)
WHERE replaced_at IS NULL
