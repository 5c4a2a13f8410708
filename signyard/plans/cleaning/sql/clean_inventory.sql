-- uses: backfill_locations, impute_dimensions, default_counts, derive_rates
-- uses: quarantine_rejected_sites
SELECT row_id, s.upload_id, s.billboard_id, lat, lon, d.width_ft, d.height_ft,
       c.frequency_per_minute, c.quantity, p.base_rate_per_month, p.card_rate_per_month,
       base_rate_per_unit, card_rate_per_unit, b.city, area, b.district, b.location,
       s.format_type, s.lighting_type, image_urls, locality
FROM standardize_sites s
JOIN site_rows USING (row_id)
JOIN resolve_coordinates USING (row_id)
JOIN backfill_locations b USING (row_id)
JOIN impute_dimensions d USING (row_id)
JOIN default_counts c USING (row_id)
JOIN derive_rates p USING (row_id)
WHERE row_id NOT IN (SELECT row_id FROM quarantine_rejected_sites)
