-- uses: compose_listing_texts, missing_categories
SELECT row_id, sheet_id, sheet_id NOT IN (SELECT sheet_id FROM missing_categories) AS exported,
       'org-1' AS organization_id, 'owner-1' AS owner_id, billboard_id AS source_iid, category_id,
       code AS lighting_type, quantity, title, description, lat, lon, google_location,
       location AS address, e.city, street, e.area, district AS landmark, height_ft AS height,
       width_ft AS width, 'ft' AS unit, NULL::TEXT AS resolution, NULL::DOUBLE AS area_sqm,
       card_rate_per_unit, base_rate_per_unit, 'active' AS listing_status,
       'approved' AS verification_status, image_urls AS thumbnail_url, NULL::TEXT AS verified_by,
       NULL::TIMESTAMPTZ AS verified_at, NULL::TEXT AS admin_notes,
       NULL::TEXT AS supporting_documents, false AS is_archived, NULL::TEXT AS updated_by,
       NULL::TEXT AS representative_id, NULL::TEXT AS representative_name,
       NULL::TEXT AS representative_email
FROM site_inventory
JOIN assign_categories USING (row_id)
JOIN code_lighting USING (row_id)
JOIN compose_listing_texts USING (row_id)
JOIN enrich_addresses e USING (row_id)
