-- uses: standardize_sites
SELECT s.upload_id, s.billboard_id, row_id, image_urls, copies
FROM standardize_sites s JOIN site_rows USING (row_id)
